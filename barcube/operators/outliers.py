"""Detect bad prices by sigma clipping each ticker's returns.

A large outlier inflates the standard deviation and masks smaller ones, so clipping repeats until an
iteration removes nothing. Tickers that fit in one task run all iterations locally. For larger tickers,
each iteration is a distributed aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barcube.functions.columns import derive, summarize
from barcube.operators.bars import TIME_ORDER, build_ticker_series
from barcube.operators.joins import lookup
from barcube.sources.scratch import materialize, materialize_with_metrics

_RETURN_COLUMNS = ("seq", "ticker", "ts", "bar_return")
_OUTLIER_SCHEMA = (
    "seq long, ticker string, ts timestamp_ntz, bar_return double, round_no int"
)


def detect_return_outliers(bars: DataFrame, sigma_threshold: float = 4.5) -> DataFrame:
    """Return the bars with outlier returns, along with `round_no`, the iteration that clipped each one."""
    series = build_ticker_series(bars, lookback=1).derive(bar_return="change")
    short_returns = series.short_rows().sortWithinPartitions("ticker", *TIME_ORDER)
    outliers = _clip_within_partitions(
        short_returns.selectExpr(*_RETURN_COLUMNS, "row_no = 1 AS opens"),
        sigma_threshold,
    )
    if not series.profile.any_long:
        return outliers
    long_returns = series.long_rows().selectExpr(*_RETURN_COLUMNS)
    return outliers.union(
        _clip_across_partitions(materialize(long_returns), sigma_threshold)
    )


def _clip_within_partitions(returns: DataFrame, sigma_threshold: float) -> DataFrame:
    """Sigma-clip locally. Each ticker must be contiguous in one partition, with `opens` flagging its first row."""

    def clip(table: pa.Table) -> list[pa.RecordBatch]:
        values = table["bar_return"].to_numpy()
        ticker_ids = table["opens"].to_numpy().cumsum()
        clip_iterations = np.zeros(len(values), np.int32)
        active_idx, iteration = np.arange(len(values)), 1
        while len(active_idx):
            group_ids = ticker_ids[active_idx]
            group_sizes = np.bincount(group_ids)[group_ids]
            residuals = (
                values[active_idx]
                - np.bincount(group_ids, values[active_idx])[group_ids] / group_sizes
            )
            stddevs = np.sqrt(
                np.bincount(group_ids, residuals**2)[group_ids] / group_sizes
            )
            is_outlier = (stddevs > 0) & (np.abs(residuals) > sigma_threshold * stddevs)
            clip_iterations[active_idx[is_outlier]] = iteration
            active_idx = active_idx[
                ~is_outlier & (np.bincount(group_ids, is_outlier) > 0)[group_ids]
            ]
            iteration = iteration + 1
        labeled = table.drop_columns("opens").append_column(
            "round_no", pa.array(clip_iterations)
        )
        return labeled.filter(clip_iterations > 0).to_batches()

    def clip_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Clip batch by batch, buffering only the last ticker, which may continue in the next batch."""
        pending = []
        for batch in batches:
            starts = np.flatnonzero(batch["opens"].to_numpy(zero_copy_only=False))
            if len(starts):
                yield from clip(
                    pa.Table.from_batches([*pending, batch.slice(0, starts[-1])])
                )
                pending = [batch.slice(starts[-1])]
            else:
                pending.append(batch)
        if pending:
            yield from clip(pa.Table.from_batches(pending))

    return returns.mapInArrow(clip_partition, _OUTLIER_SCHEMA)


def _clip_across_partitions(returns: DataFrame, sigma_threshold: float) -> DataFrame:
    """Sigma-clip across partitions. Each ticker's inliers form an interval, so iterations track only its bounds."""
    remaining_df = derive(returns, low="double('-inf')", high="double('inf')")
    iteration_bounds = []
    for iteration in count(1):
        max_deviation = f"{sigma_threshold} * stddev_pop(bar_return)"
        new_bounds = summarize(
            remaining_df,
            ["ticker"],
            low=f"greatest(max(low), avg(bar_return) - {max_deviation})",
            high=f"least(min(high), avg(bar_return) + {max_deviation})",
            lowest="min(bar_return)",
            highest="max(bar_return)",
        ).filter("lowest < highest AND (lowest < low OR highest > high)")
        bounds, metrics = materialize_with_metrics(
            new_bounds.selectExpr("ticker", "low", "high", f"{iteration} AS round_no"),
            n="count(*)",
        )
        iteration_bounds.append(bounds)
        if metrics["n"] == 0:
            break
        remaining_df = lookup(returns, bounds, ["ticker"], "inner").filter(
            "bar_return >= low AND bar_return <= high"
        )

    outliers = lookup(
        returns, reduce(DataFrame.union, iteration_bounds), ["ticker"], "inner"
    ).filter("bar_return < low OR bar_return > high")
    return summarize(outliers, _RETURN_COLUMNS, round_no="min(round_no)")
