"""Jobs that maintain and query the stock and time dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barcube.operators import families, stocks
from barcube.operators.bars import build_ticker_series
from barcube.operators.count_windows import (
    get_first_close_times,
    build_window_dimension,
    with_window_bounds,
)
from barcube.operators.coverage import COVERAGE_COLUMNS
from barcube.plans import RUN_DATE
from barcube.session import run_concurrently
from barcube.settings import WindowGeometry
from barcube.sources.dataset import read_table, read_tables
from barcube.sources.presets import parse_presets
from barcube.sources.store import TableStore, Transaction
from barcube.warehouse.dimensions import add_minutes, link_minutes, replace_stocks
from barcube.warehouse.tables import DIM_STOCK, DIM_TIME, DIM_WINDOW


def build_dim_time(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Insert new minutes from the feed into the time dimension, and return the dimension."""
    bars = read_table(spark, data_dir, "bars")
    store = TableStore.at(spark, out)
    store.apply(lambda tx: add_minutes(tx, bars))
    return store.read(DIM_TIME)


def link_minutes_to_windows(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    geometry: WindowGeometry = WindowGeometry(),
) -> DataFrame:
    """Write the time dimension with each minute's window coverage, and return that coverage."""
    bars = read_table(spark, data_dir, "bars")
    store = TableStore.for_results(spark, out, "link_minutes_to_windows")

    def write_dimensions(transaction: Transaction) -> None:
        bars_with_bounds = with_window_bounds(
            build_ticker_series(bars, lookback=geometry.size), geometry
        )
        window_dimension, _ = run_concurrently(
            spark,
            lambda: build_window_dimension(bars_with_bounds, geometry),
            lambda: add_minutes(transaction, bars),
        )
        transaction.replace(DIM_WINDOW, window_dimension.rows)
        link_minutes(transaction, transaction.read(DIM_WINDOW))

    store.apply(write_dimensions)
    return store.read(DIM_TIME).select("time_key", *COVERAGE_COLUMNS)


def refresh_stock_dimension(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Insert presets, upsert the stock master and add stubs, then return the stored dimension."""
    stored_stocks, presets, master, bars = read_tables(
        spark, data_dir, "stored_stocks", "stock_presets", "stock_master", "bars"
    )
    refreshed = stocks.refresh_stocks(
        stored_stocks,
        run_date,
        presets=stocks.get_latest_per_ticker(parse_presets(presets), ["preset_id"]),
        master=stocks.latest_master(master),
        closings=get_first_close_times(bars),
    )
    store = TableStore.at(spark, out)
    store.apply(lambda tx: replace_stocks(tx, refreshed))
    return store.read(DIM_STOCK)


def upsert_stock_master(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Upsert the stock master into the current rows (SCD Type 1), and return each row with its merge action."""
    stored_stocks, master = read_tables(
        spark, data_dir, "stored_stocks", "stock_master"
    )
    merged = stocks.refresh_stocks(
        stored_stocks, run_date, master=stocks.latest_master(master)
    )
    TableStore.at(spark, out).apply(lambda tx: replace_stocks(tx, merged))
    return merged


def infer_stub_stocks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return stub stocks for tickers that have a closed window but no current dimension row."""
    stored_stocks, bars = read_tables(spark, data_dir, "stored_stocks", "bars")
    return stocks.build_stub_stocks(
        stocks.filter_unknown_tickers(get_first_close_times(bars), stored_stocks),
        stored_stocks,
        run_date,
    )


def scd2_merge_master(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Merge the stock master as SCD Type 2, and return each row with its merge action."""
    stored_stocks, master = read_tables(
        spark, data_dir, "stored_stocks", "stock_master"
    )
    merged = stocks.merge_scd2(stored_stocks, stocks.latest_master(master), run_date)
    TableStore.at(spark, out).apply(lambda tx: replace_stocks(tx, merged))
    return merged


def scd2_stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each stock's SCD Type 2 history from all dated stock master deliveries."""
    return stocks.build_version_history(read_table(spark, data_dir, "stock_master"))


def bars_with_stock_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to the stock version in effect on its trade date."""
    attributes = ("company_name", "sector", "industry")
    bars = stocks.with_stock_as_of(
        *read_tables(spark, data_dir, "bars", "stored_stocks"), *attributes
    )
    return bars.selectExpr("seq", "ticker", "trade_date", "stock_key", *attributes)


def company_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers connected by any current or past company name, so company totals can be consolidated."""
    stored_stocks, master = read_tables(
        spark, data_dir, "stored_stocks", "stock_master"
    )
    return families.find_company_families(
        stored_stocks.unionByName(master, allowMissingColumns=True)
    )
