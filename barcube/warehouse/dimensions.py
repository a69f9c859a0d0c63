"""Maintain the stock and time dimension tables."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation

from barcube import schemas
from barcube.functions.columns import aliased_columns
from barcube.operators.calendar import build_time_dimension
from barcube.operators.coverage import COVERAGE_COLUMNS, with_covering_windows
from barcube.operators.stocks import build_stub_stocks, filter_unknown_tickers
from barcube.settings import TradingHours
from barcube.sources.scratch import materialize_with_metrics
from barcube.sources.store import Snapshot, Transaction
from barcube.warehouse.cuboids import restate_cuboids
from barcube.warehouse.tables import DIM_STOCK, DIM_TIME

log = logging.getLogger(__name__)

_ACTIONS = ("kept", "updated", "expired", "inserted", "stubbed")


def stored_stocks(snapshot: Snapshot) -> DataFrame:
    """Return the stock dimension, or an empty DataFrame if it doesn't exist yet."""
    stored = snapshot.read_if_present(DIM_STOCK)
    return (
        snapshot.store.spark.read.schema(schemas.STOCKS).parquet()
        if stored is None
        else stored
    )


def replace_stocks(transaction: Transaction, stocks: DataFrame) -> dict[str, int]:
    """Overwrite the stock dimension with `stocks`, and return the row count per `action`.

    Cuboids that were loaded with `follow_stocks` are restated in the same transaction.
    """
    observation = Observation()
    count_exprs = aliased_columns(
        **{action: f"count_if(action = '{action}')" for action in _ACTIONS}
    )
    transaction.replace(
        DIM_STOCK, stocks.observe(observation, *count_exprs).drop("action")
    )
    log.info("stock dimension: %s", observation.get)
    if transaction.notes.get("follow_stocks"):
        moved_count = restate_cuboids(transaction, transaction.read(DIM_STOCK))
        log.info("%d tickers moved to other groups", moved_count)
    return observation.get


def add_stub_stocks(
    transaction: Transaction, first_closes: DataFrame, run_date: date
) -> int:
    """Insert stubs for tickers in `first_closes` that are missing from the dimension, in `closed_at` order."""
    stored = stored_stocks(transaction)
    unknown_tickers, metrics = materialize_with_metrics(
        filter_unknown_tickers(first_closes, stored), tickers="count(*)"
    )
    if metrics["tickers"] == 0 and DIM_STOCK in transaction.table_names():
        return 0
    return transaction.append(
        DIM_STOCK, build_stub_stocks(unknown_tickers, stored, run_date)
    )


def add_minutes(
    transaction: Transaction, bars: DataFrame, hours: TradingHours = TradingHours()
) -> int:
    """Append the minutes in `bars` that are missing from the time dimension."""
    minutes = build_time_dimension(bars, hours)
    stored = transaction.read_if_present(DIM_TIME)
    new_minutes = (
        minutes if stored is None else minutes.join(stored, "time_key", "anti")
    )
    return transaction.append(DIM_TIME, new_minutes)


def link_minutes(transaction: Transaction, windows: DataFrame) -> int:
    """Record which `windows` cover each minute in the time dimension. Minutes added later have nulls."""
    return transaction.replace(
        DIM_TIME, with_covering_windows(transaction.read(DIM_TIME), windows)
    )


def drop_time_links(transaction: Transaction) -> None:
    dim_time = transaction.read_if_present(DIM_TIME)
    if dim_time is not None and COVERAGE_COLUMNS[0] in dim_time.columns:
        transaction.replace(DIM_TIME, dim_time.drop(*COVERAGE_COLUMNS))
