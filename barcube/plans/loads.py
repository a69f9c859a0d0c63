"""End-to-end warehouse load and maintenance jobs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from barcube.functions.clock import timestamp_literal
from barcube.functions.columns import summarize
from barcube.operators.bars import IS_COMPLETE, with_latest_time
from barcube.operators.count_windows import compute_expected_load_counts
from barcube.operators.lattice import compute_lattice_deltas
from barcube.plans import CUTOVER, RUN_DATE
from barcube.settings import LoadSettings
from barcube.sources.database import Database
from barcube.sources.dataset import read_table, read_tables, table_path
from barcube.sources.scratch import materialize, materialize_with_cleanup, scratch_scope
from barcube.sources.store import TableStore
from barcube.warehouse import Warehouse
from barcube.warehouse.load import stage_bars
from barcube.warehouse.replica import build_sync_report
from barcube.warehouse.tables import CUBOIDS, DIM_STOCK, DIM_TIME, DIM_WINDOW, FACTS

WITH_RETENTION = LoadSettings(run_date=RUN_DATE)
WITHOUT_RETENTION = replace(WITH_RETENTION, keep_latest=0)
_RECOVERY_CUTOFF_DATES = (date(2024, 12, 31), date(2025, 1, 3))


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: LoadSettings = WITH_RETENTION,
) -> DataFrame:
    """Run a full load from bar files, stock master files and presets, and return the stored cuboids."""
    warehouse = Warehouse(spark, out, settings)
    warehouse.load_files(
        bars=table_path(data_dir, "bar_lines"),
        master=table_path(data_dir, "master_lines"),
        presets=table_path(data_dir, "stock_presets"),
    )
    return warehouse.lattice()


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reconciliation counts for a load: rows read and rejected, windows, and facts."""
    return compute_expected_load_counts(read_table(spark, data_dir, "bars"))


def build_fact_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all facts partitioned by date, validate their foreign keys, and return the facts."""
    settings = replace(WITHOUT_RETENTION, maintain_cuboids=False, check_keys=True)
    return (
        create_loaded_warehouse(spark, data_dir, out, settings)
        .table(FACTS)
        .drop("trade_date")
    )


def retain_latest_facts(
    spark: SparkSession, data_dir: str, out: str | None = None, keep: int = 30
) -> DataFrame:
    """Load a warehouse that retains only the latest `keep` facts, and return those facts."""
    settings = replace(WITH_RETENTION, keep_latest=keep, maintain_cuboids=False)
    warehouse = create_empty_warehouse(spark, out, settings)
    warehouse.load_bars(read_table(spark, data_dir, "bars"), data_dir)
    facts = warehouse.table(FACTS).join(warehouse.table(DIM_STOCK), "stock_key")
    return facts.selectExpr(
        "bar_key", "time_key", "window_key", "ticker", "seq", "close_price", "volume"
    )


def incremental_load(
    spark: SparkSession, data_dir: str, out: str | None = None, cutoff: date = CUTOVER
) -> DataFrame:
    """Load the bars before `cutoff`, then the rest, and return every window with its closing indicators."""
    warehouse = create_empty_warehouse(
        spark, out, replace(WITHOUT_RETENTION, maintain_cuboids=False)
    )
    for batch_name, bars in _deliveries(read_table(spark, data_dir, "bars"), cutoff):
        warehouse.load_bars(bars, batch_name)

    indicator_columns = ("vwap", "sma_20", "ema_9", "rsi_14")
    window_metrics = summarize(
        warehouse.table(FACTS),
        ["window_key"],
        volume_sum="sum(volume)",
        **{
            name: f"max({name}) FILTER (WHERE is_window_last_bar)"
            for name in indicator_columns
        },
    )
    return (
        warehouse.table(DIM_WINDOW)
        .join(window_metrics.hint("merge"), "window_key")
        .selectExpr(
            "ticker",
            "window_no",
            "load_no AS run_no",
            "window_start_ts",
            "window_end_ts",
            "volume_sum",
            *indicator_columns,
        )
    )


def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoffs: tuple[date, date] = _RECOVERY_CUTOFF_DATES,
) -> DataFrame:
    """Simulate a failure in the second of three batches, and return committed progress before and after recovery."""
    batches = _deliveries(read_table(spark, data_dir, "bars"), *cutoffs)
    warehouse = create_empty_warehouse(spark, out, WITHOUT_RETENTION)
    _simulate_interrupted_load(warehouse, batches)
    progress_at_failure = materialize(_get_progress(warehouse, "stopped"))
    return progress_at_failure.union(
        _get_progress(_restart_and_replay(warehouse, batches), "finished")
    )


def vacuum_warehouse(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoffs: tuple[date, date] = _RECOVERY_CUTOFF_DATES,
) -> DataFrame:
    """Simulate a load failure and recovery with retention, vacuum all unused files, and count each table's rows.

    `row_count` counts the rows visible to readers; `rows_on_disk` counts those in all files under the table directory.
    """
    bars, stocks = read_tables(spark, data_dir, "bars", "stored_stocks")
    warehouse = create_empty_warehouse(spark, out, WITH_RETENTION)
    warehouse.import_stocks(stocks)
    _simulate_interrupted_load(warehouse, _deliveries(bars, *cutoffs))
    _restart_and_replay(warehouse, _deliveries(bars, *cutoffs)).vacuum(grace_seconds=0)

    def count_rows(table: str) -> DataFrame:
        visible_rows = warehouse.table(table).selectExpr("true AS is_seen")
        combined_rows = visible_rows.union(
            warehouse.store.rows_on_disk(table).selectExpr("false")
        )
        aggregations = {
            "row_count": "count_if(is_seen)",
            "rows_on_disk": "count_if(NOT is_seen)",
        }
        return summarize(combined_rows, [], table_name=f"'{table}'", **aggregations)

    return reduce(
        DataFrame.union,
        map(count_rows, (DIM_STOCK, DIM_TIME, DIM_WINDOW, FACTS, CUBOIDS)),
    )


def backfill_warehouse(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load on-time bars, backfill late-arriving ones, and return the cuboids with the backfill deltas."""
    bars, stocks = read_tables(spark, data_dir, "bars", "stored_stocks")
    warehouse = create_empty_warehouse(
        spark, out, replace(WITHOUT_RETENTION, allow_backfill=True)
    )
    warehouse.import_stocks(stocks)

    def load_and_backfill() -> DataFrame:
        bars_with_latest_ts = materialize(with_latest_time(bars))
        initial_batch = (
            bars_with_latest_ts.filter("ts = latest_ts")
            .drop("latest_ts")
            .union(bars.filter(f"NOT {IS_COMPLETE}"))
        )
        warehouse.load_bars(initial_batch, "punctual")
        previous_lattice = materialize(warehouse.lattice())
        warehouse.backfill(bars_with_latest_ts.filter("ts < latest_ts"))
        return compute_lattice_deltas(warehouse.lattice(), previous_lattice)

    return materialize_with_cleanup(spark, load_and_backfill)


def sync_warehouse_to_database(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    database: Database | None = None,
    cutoffs: tuple[date, ...] = _RECOVERY_CUTOFF_DATES,
) -> DataFrame:
    """Load the bars in batches, syncing a database after each, then replay the last batch and sync again.

    Return the changed row counts and the resulting database row counts and sums, per sync and table.
    """
    bars, stocks = read_tables(spark, data_dir, "bars", "stored_stocks")
    warehouse = create_empty_warehouse(spark, out, WITH_RETENTION)
    database = database or Database.of_session(spark)
    warehouse.import_stocks(stocks)
    batches, reports = _deliveries(bars, *cutoffs), []
    for sync_no, (batch_name, batch) in enumerate([*batches, batches[-1]], 1):
        warehouse.load_bars(batch, batch_name)
        reports.append(
            build_sync_report(spark, database, warehouse.sync(database)).selectExpr(
                f"{sync_no} AS sync_no", "*"
            )
        )
    return reduce(DataFrame.union, reports)


def full_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load, apply the stock master, then truncate and reload the facts so all aggregates use the new attributes."""
    bars, master = read_tables(spark, data_dir, "bars", "stock_master")
    warehouse = create_loaded_warehouse(spark, data_dir, out, WITH_RETENTION)
    warehouse.apply_master(master)
    warehouse.empty_facts()
    warehouse.load_bars(bars, data_dir)
    return warehouse.lattice()


def restate_warehouse(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load with retention, apply the stock master without reloading, and return the cuboids with their deltas."""
    warehouse = create_loaded_warehouse(
        spark, data_dir, out, replace(WITH_RETENTION, follow_stocks=True)
    )
    previous_lattice = materialize(warehouse.lattice())
    warehouse.apply_master(read_table(spark, data_dir, "stock_master"))
    return compute_lattice_deltas(warehouse.lattice(), previous_lattice)


def create_empty_warehouse(
    spark: SparkSession, out: str | None, settings: LoadSettings
) -> Warehouse:
    return Warehouse(
        spark, TableStore.for_results(spark, out, "warehouse_jobs").folder, settings
    )


def create_loaded_warehouse(
    spark: SparkSession, data_dir: str, out: str | None, settings: LoadSettings
) -> Warehouse:
    """Create a warehouse loaded with the stored stocks and all bars from `data_dir`."""
    bars, stocks = read_tables(spark, data_dir, "bars", "stored_stocks")
    warehouse = create_empty_warehouse(spark, out, settings)
    warehouse.import_stocks(stocks)
    warehouse.load_bars(bars, data_dir)
    return warehouse


def _deliveries(bars: DataFrame, *cutoffs: date) -> list[tuple[str, DataFrame]]:
    """Split the feed into named batches at the cutoff dates. Rows with a null timestamp go in the last batch."""
    batches = []
    for cutoff in cutoffs:
        batches.append(
            (f"before {cutoff}", bars.filter(f"ts < {timestamp_literal(cutoff)}"))
        )
        bars = bars.filter(f"ts IS NULL OR ts >= {timestamp_literal(cutoff)}")
    return [*batches, (f"since {cutoffs[-1]}", bars)]


def _simulate_interrupted_load(
    warehouse: Warehouse, batches: list[tuple[str, DataFrame]]
) -> None:
    """Load the first batch, then stage the second batch's facts without updating the cuboids or committing."""
    (batch_name, first_batch), (_, second_batch) = batches[:2]
    warehouse.load_bars(first_batch, batch_name)
    with scratch_scope(warehouse.store.spark):
        stage_bars(
            warehouse.store.begin(),
            second_batch,
            replace(warehouse.settings, maintain_cuboids=False),
        )


def _restart_and_replay(
    interrupted: Warehouse, batches: list[tuple[str, DataFrame]]
) -> Warehouse:
    """Reopen the warehouse and replay all batches, then resubmit the second as a duplicate."""
    warehouse = Warehouse(
        interrupted.store.spark, interrupted.store.folder, interrupted.settings
    )
    for batch_name, bars in [*batches, batches[1]]:
        warehouse.load_bars(bars, batch_name)
    return warehouse


def _get_progress(warehouse: Warehouse, stage: str) -> DataFrame:
    return warehouse.progress().selectExpr(f"'{stage}' AS stage", "*")
