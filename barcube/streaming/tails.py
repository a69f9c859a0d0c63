"""Bounded lookback state for streaming jobs, stored as a table of each ticker's most recent bars."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame

from barcube.operators.bars import (
    TAIL_COLUMNS,
    is_among_last,
    get_last_bars,
    filter_usable_bars,
)
from barcube.session import run_concurrently
from barcube.sources.buckets import TableBuckets, BucketOverwrite
from barcube.sources.scratch import materialize
from barcube.sources.store import WriteRoute, Transaction

T = TypeVar("T")


class LookbackState:
    """The state in `table` needed to process a `batch`: the last `length` bars per ticker, with `columns`.

    Pass the batch's cleaned `tickers` to avoid scanning the batch for them.
    """

    def __init__(
        self,
        transaction: Transaction,
        table: str,
        batch: DataFrame,
        length: int,
        columns: Sequence[str] = (),
        tickers: DataFrame | None = None,
    ) -> None:
        self._buckets = TableBuckets(
            transaction,
            table,
            filter_usable_bars(batch) if tickers is None else tickers,
        )
        self._length = length
        self._columns = list(dict.fromkeys([*TAIL_COLUMNS, *columns]))
        self.table, self.stored = table, self._buckets.read()

    def advance(
        self,
        series: DataFrame,
        output_filter: str,
        columns: Sequence[str],
        emit: Callable[[DataFrame], T],
    ) -> T:
        """Materialize `series` (lookback plus new bars) once, update the state, and `emit` the output rows.

        Output rows are those matching `output_filter`. They include the state columns and `columns`.
        """
        required_rows = series.filter(
            f"({output_filter}) OR {is_among_last(self._length)}"
        )
        column_names = dict.fromkeys([*self._columns, *columns])
        rows = materialize(
            required_rows.selectExpr(*column_names, f"{output_filter} AS is_output")
        )
        result, _ = run_concurrently(
            series.sparkSession,
            lambda: emit(rows.filter("is_output")),
            lambda: self._buckets.replace(
                get_last_bars(rows, self._length, self._columns)
            ),
        )
        return result

    def append_new(
        self,
        series: DataFrame,
        table: str,
        columns: Sequence[str],
        *extra_routes: WriteRoute | BucketOverwrite,
        only: str = "true",
    ) -> int:
        """Append the new bars in `series` to `table`, update the state and populate `extra_routes` in one write.

        Rows that don't match the `only` predicate are excluded from the series and left to `extra_routes`.
        """
        new_bars_route = WriteRoute(table, f"{only} AND earlier_total IS NULL", columns)
        lookback_filter = f"{only} AND {is_among_last(self._length)}"
        return self._buckets.route(
            series, lookback_filter, self._columns, new_bars_route, *extra_routes
        )[table]
