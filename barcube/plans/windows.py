"""Count-based and time-based window jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barcube.operators import count_windows, specs, time_windows, window_queries
from barcube.operators.bars import build_ticker_series
from barcube.settings import WindowGeometry
from barcube.sources.dataset import read_table, read_tables
from barcube.sources.store import TableStore, Transaction
from barcube.warehouse.tables import DIM_WINDOW


def build_window_registry(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    geometry: WindowGeometry = WindowGeometry(),
) -> DataFrame:
    """Store and return every closed window, numbered across all tickers in closing order."""

    def write_window_dimension(transaction: Transaction) -> None:
        series = build_ticker_series(
            read_table(spark, data_dir, "bars"), lookback=geometry.size
        )
        series_with_bounds = count_windows.with_window_bounds(series, geometry)
        transaction.replace(
            DIM_WINDOW,
            count_windows.build_window_dimension(series_with_bounds, geometry).rows,
        )

    store = TableStore.at(spark, out)
    store.apply(write_window_dimension)
    return store.read(DIM_WINDOW)


def configured_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sliding, tumbling or hopping count-based windows for each window spec."""
    return specs.compute_windows_per_spec(
        *read_tables(spark, data_dir, "bars", "window_specs")
    )


def window_scoped_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate totals over the windows listed in each request, applying its minimum volume filter."""
    return window_queries.aggregate_scoped_totals(
        *read_tables(spark, data_dir, "bars", "window_requests")
    )


def window_over_window_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each window's change in volume and closing price from the previous window."""
    return count_windows.compute_window_changes(read_table(spark, data_dir, "bars"))


def daily_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count windows and fact rows per ticker and day, and compare with the expected daily window count."""
    return count_windows.count_windows_per_day(read_table(spark, data_dir, "bars"))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample bars to 5-minute, 30-minute, hourly and daily OHLCV candles."""
    return time_windows.resample(read_table(spark, data_dir, "bars"))


def trading_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate OHLCV for each ticker's pre-market, regular, closing and after-hours sessions."""
    return time_windows.aggregate_trading_sessions(read_table(spark, data_dir, "bars"))


def bar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report minute coverage and gaps during regular trading hours per ticker and day."""
    return time_windows.compute_minute_coverage(read_table(spark, data_dir, "bars"))


def fill_missing_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each ticker's regular-hours bars into a continuous one-minute series."""
    return time_windows.forward_fill_minutes(read_table(spark, data_dir, "bars"))
