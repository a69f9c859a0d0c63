"""Streaming jobs run against a replay of the recorded feed. Each returns its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barcube.functions.columns import derive
from barcube.plans.loads import (
    WITH_RETENTION,
    WITHOUT_RETENTION,
    create_empty_warehouse,
)
from barcube.schemas import MEASURES
from barcube.settings import LoadSettings
from barcube.sources.database import Database
from barcube.sources.dataset import read_table, read_tables
from barcube.sources.store import TableStore
from barcube.streaming import (
    StreamJob,
    indicators,
    intake,
    replay,
    replay_together,
    stock_changes,
    warehouse,
    windows,
)
from barcube.warehouse.replica import read_replica_lattice


def stream_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: LoadSettings = WITH_RETENTION,
) -> DataFrame:
    """Run the streaming load of windows, facts and dimensions, and return the cuboids."""
    bars, stocks = read_tables(spark, data_dir, "bars", "stored_stocks")
    star_schema = create_empty_warehouse(spark, out, settings)
    star_schema.import_stocks(stocks)
    replay(warehouse.warehouse_load(settings), bars, star_schema.store)
    return star_schema.lattice()


def stream_warehouse_to_database(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Run the streaming load, replicate each micro-batch's changes to a database, and return the replica's cuboids."""
    bars, stocks = read_tables(spark, data_dir, "bars", "stored_stocks")
    star_schema = create_empty_warehouse(spark, out, WITH_RETENTION)
    database = database or Database.of_session(spark)
    star_schema.import_stocks(stocks)
    replay(
        warehouse.synced_to(warehouse.warehouse_load(star_schema.settings), database),
        bars,
        star_schema.store,
    )
    return read_replica_lattice(star_schema.store.snapshot(), database)


def stream_dashboard_series(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update each dashboard request's per-minute series as bars arrive."""
    stocks, requests = read_tables(
        spark, data_dir, "stored_stocks", "dashboard_requests"
    )
    store = _replay_bars(
        spark, data_dir, out, warehouse.dashboard_series(stocks, requests)
    )
    return warehouse.read_dashboard_series(store.snapshot())


def stream_series_with_stock_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain the dashboard series from bars and stock master updates, which reclassify a stock's full history."""
    tables = ("bars", "stock_master", "stored_stocks", "dashboard_requests")
    bars, master, stocks, requests = read_tables(spark, data_dir, *tables)
    star_schema = create_empty_warehouse(spark, out, WITHOUT_RETENTION)
    star_schema.import_stocks(stocks)
    job = stock_changes.series_with_stock_changes(requests, star_schema.settings)
    replay_together(job, {"seq": bars, "row_id": master}, star_schema.store)
    return stock_changes.read_current_series(star_schema.store.snapshot())


def stream_lattice_with_stock_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the streaming load with retention and stock master updates, and return the reclassified cuboids."""
    bars, master, stocks = read_tables(
        spark, data_dir, "bars", "stock_master", "stored_stocks"
    )
    star_schema = create_empty_warehouse(spark, out, WITH_RETENTION)
    star_schema.import_stocks(stocks)
    replay_together(
        stock_changes.load_with_stock_changes(star_schema.settings),
        {"seq": bars, "row_id": master},
        star_schema.store,
    )
    return star_schema.lattice()


def stream_validate_bars(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate incoming bars and return each bar's status: accepted, late or a validation error."""
    store = _replay_bars(spark, data_dir, out, intake.validate_bars())
    valid_bars = derive(store.read(intake.VALID_BARS), status="'accepted'")
    all_bars = valid_bars.unionByName(store.read(intake.QUARANTINED_BARS))
    return all_bars.selectExpr("seq", "ticker", "ts", "status")


def stream_deduplicate_bars(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate bars by ticker and timestamp, keeping the first to arrive."""
    store = _replay_bars(spark, data_dir, out, intake.drop_repeats())
    return store.read(intake.FIRST_ARRIVALS).drop("trade_date")


def stream_master_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert a stream of stock master records and return the current stocks table."""
    store = TableStore.for_results(spark, out, "stream_master_upsert")
    replay(
        intake.upsert_master(),
        read_table(spark, data_dir, "stock_master"),
        store,
        "row_id",
    )
    return store.read(intake.CURRENT_STOCKS).drop("bucket")


def stream_indicators(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute each bar's indicators in arrival order."""
    store = _replay_bars(spark, data_dir, out, indicators.indicators_on_arrival())
    return store.read(indicators.LIVE_INDICATORS)


def stream_indicators_in_time_order(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute indicators in event-time order. Bars over ten minutes late are flagged and get no indicators."""
    store = _replay_bars(spark, data_dir, out, indicators.indicators_in_time_order())
    store.apply(indicators.release_waiting)
    on_time_bars = derive(store.read(indicators.ORDERED_INDICATORS), is_late="false")
    late_bars = derive(store.read(indicators.TOO_LATE_BARS), is_late="true")
    all_bars = on_time_bars.unionByName(late_bars, allowMissingColumns=True)
    return all_bars.selectExpr("seq", "ticker", "ts", "is_late", *MEASURES)


def stream_rsi_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Emit one alert each time a ticker becomes overbought or oversold."""
    job = indicators.rsi_alerts(read_table(spark, data_dir, "stored_stocks"))
    return _replay_bars(spark, data_dir, out, job).read(indicators.RSI_ALERTS)


def stream_count_windows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each count-based window and its bar sequence numbers, as emitted when its closing bar arrived."""
    store = _replay_bars(spark, data_dir, out, windows.count_windows_on_arrival())
    return store.read(windows.COUNT_WINDOWS).selectExpr(
        "ticker",
        "window_no",
        "window_start_ts",
        "window_end_ts",
        "trade_date",
        "volume_sum",
        "bar_seqs",
    )


def stream_tumbling_windows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate OHLCV per ticker over 30-minute tumbling windows, including all late bars."""
    store = _replay_bars(spark, data_dir, out, windows.tumbling_windows())
    return windows.read_tumbling_windows(store.snapshot())


def stream_time_sliding_windows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate 30-minute windows with a 5-minute slide, keeping those with at least 20 bars."""
    store = _replay_bars(spark, data_dir, out, windows.sliding_windows())
    return windows.read_sliding_windows(store.snapshot())


def stream_final_windows(
    spark: SparkSession, data_dir: str, out: str | None = None, wait_minutes: int = 10
) -> DataFrame:
    """Return each sliding window as finalized once the feed's event time passed its end by `wait_minutes`."""
    store = _replay_bars(
        spark, data_dir, out, windows.final_windows(wait_minutes=wait_minutes)
    )
    return store.read(windows.FINAL_WINDOWS).drop("trade_date")


def stream_session_windows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Group each ticker's bars into session windows separated by gaps of more than five minutes."""
    store = _replay_bars(spark, data_dir, out, windows.bursts())
    return store.read(windows.SESSION_WINDOWS).drop("trade_date", "bucket")


def _replay_bars(
    spark: SparkSession, data_dir: str, out: str | None, job: StreamJob
) -> TableStore:
    store = TableStore.for_results(spark, out, job.name)
    replay(job, read_table(spark, data_dir, "bars"), store)
    return store
