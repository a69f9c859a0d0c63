"""Batches rewrite only the affected partitions, and unreferenced files are vacuumed."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from barcube.schemas import MEASURES
from barcube.settings import LoadSettings, WindowGeometry
from barcube.sources.buckets import KEYS_PER_BUCKET_SETTING
from barcube.sources.cleanup import CleanupResult, WriteTracker
from barcube.sources.files import write_parquet
from barcube.sources.store import GRACE_PERIOD_SETTING, TableStore
from barcube.streaming import indicators, windows
from barcube.warehouse import Warehouse, bar_tables, tables
from tests import brute_force
from tests.building import assign_seq, bar, make_df, generate_random_walk
from tests.comparing import rows_of

MINUTES_PER_DAY = 24 * 60
TICKERS = "ABCDEFGHIJKL"


@pytest.fixture
def rewritten(store, set_conf):
    """Configure three tickers per bucket and return a helper that lists the partitions an operation rewrites."""
    set_conf(KEYS_PER_BUCKET_SETTING, 3)

    def get_rewritten_partitions(table, operation):
        before = set(store.snapshot().folders(table))
        assert len(before) > 3
        operation()
        superseded = before - set(store.snapshot().folders(table))
        return sorted(
            folder.split("/load=")[1].split("/", 1)[1] for folder in superseded
        )

    return get_rewritten_partitions


def list_store_files(store):
    return {path for path in Path(store.folder).rglob("*") if path.is_file()}


def test_single_bar_rewrites_one_lookback_bucket_and_invalid_row_rewrites_none(
    store, step, rewritten
):
    job = indicators.indicators_on_arrival()
    table = "live_indicators_tails"
    bars = assign_seq(
        [
            *(row for ticker in TICKERS for row in generate_random_walk(ticker, 25)),
            bar("C", 99),
            bar(None, 0),
        ]
    )
    step(job, bars[:-2])
    assert len(rewritten(table, lambda: step(job, bars[-2:-1]))) == 1
    assert rewritten(table, lambda: step(job, bars[-1:])) == []
    assert store.read(table).count() == 19 * len(TICKERS)
    assert rows_of(
        store.read(indicators.LIVE_INDICATORS), "seq", *MEASURES
    ) == brute_force.compute_all_measures(bars)


def test_late_bar_rewrites_only_its_session_window_date_and_bucket(
    store, step, rewritten
):
    bars = assign_seq(
        [
            *(
                bar(ticker, day * MINUTES_PER_DAY)
                for day in range(4)
                for ticker in TICKERS
            ),
            bar("C", 2),
            bar(None, 0),
        ]
    )
    step(windows.bursts(), bars[:-2])
    [partition] = rewritten(
        windows.SESSION_WINDOWS, lambda: step(windows.bursts(), bars[-2:-1])
    )
    assert partition.startswith("trade_date=2024-12-30/bucket=")
    assert (
        rewritten(windows.SESSION_WINDOWS, lambda: step(windows.bursts(), bars[-1:]))
        == []
    )
    assert rows_of(
        store.read(windows.SESSION_WINDOWS), "count(*)", "sum(bar_count)"
    ) == [(48, 49)]


def test_late_bar_merges_into_multi_day_session_window(store, step):
    job = windows.bursts(gap_minutes=60)
    bars = assign_seq(bar("A", 60 * hour) for hour in [*range(100), -1])
    step(job, bars[:-1])
    step(job, bars[-1:])
    assert rows_of(store.read(windows.SESSION_WINDOWS), "bar_count") == [(101,)]


def test_partial_tumbling_windows_are_appended_and_merged_by_compaction(
    store, step, monkeypatch
):
    monkeypatch.setattr("barcube.sources.store._FOLDERS_TO_UNITE", 3)
    row_counts = []
    for row in assign_seq(bar("A", minute, close=minute) for minute in (2, 1, 3)):
        assert step(windows.tumbling_windows(), [row]) == 1
        row_counts.append(store.read(windows.TUMBLING_WINDOWS).count())
    assert row_counts == [1, 2, 1]
    assert rows_of(
        windows.read_tumbling_windows(store.snapshot()), "open_price", "close_price"
    ) == [(1, 3)]


def test_late_bar_restates_only_affected_dates(spark, store, rewritten):
    bars = assign_seq(
        row
        for ticker in TICKERS
        for row in generate_random_walk(ticker, 720, step=timedelta(minutes=10))
    )
    store.apply(
        partial(
            bar_tables.store_indicators, bars=make_df(spark, bars[:100] + bars[101:])
        )
    )
    backfill = partial(
        bar_tables.backfill_indicators, late=make_df(spark, bars[100:101])
    )
    partitions = rewritten(bar_tables.INDICATORS, lambda: store.apply(backfill))
    assert [partition.split("/")[0] for partition in partitions] == [
        "trade_date=2024-12-31"
    ]
    restated_df = store.read(bar_tables.INDICATORS).filter("ticker = 'A'")
    assert rows_of(restated_df, "seq", *MEASURES) == brute_force.compute_all_measures(
        bars[:720]
    )


def test_warehouse_backfill_reads_and_rewrites_only_affected_buckets(
    spark, store, set_conf
):
    set_conf(KEYS_PER_BUCKET_SETTING, 3)
    settings = LoadSettings(
        window=WindowGeometry(2, 1, 0, 2), keep_latest=0, allow_backfill=True
    )
    warehouse = Warehouse(spark, store.folder, settings)
    minutes = (0, 1, MINUTES_PER_DAY, MINUTES_PER_DAY + 1, MINUTES_PER_DAY + 3)
    bars = assign_seq(
        [
            *(bar(ticker, minute) for ticker in TICKERS for minute in minutes),
            bar("C", MINUTES_PER_DAY + 2, volume=1),
        ]
    )
    warehouse.load_bars(make_df(spark, bars[:-1]), "punctual")
    before = store.snapshot()
    [(affected_bucket,)] = rows_of(
        before.read(tables.LOADED_BARS)
        .filter("ticker = 'C'")
        .select("bucket")
        .distinct()
    )
    for path in Path(store.folder, tables.LOADED_BARS).rglob("*.parquet"):
        if path.parent.name != f"bucket={affected_bucket}":
            path.write_text("damaged on purpose, so that reading it fails")

    warehouse.backfill(make_df(spark, bars[-1:]))
    for table in (
        tables.FACTS,
        tables.DIM_WINDOW,
        tables.LOADED_BARS,
        tables.TICKER_TOTALS,
        tables.CUBOIDS,
    ):
        superseded = set(before.folders(table)) - set(store.snapshot().folders(table))
        assert (
            len(superseded)
            == (8 if table == tables.CUBOIDS else 1)
            < len(before.folders(table)) / 2
        )
    totals = rows_of(
        warehouse.cuboid("company"), "company_name", "row_count", "volume_sum"
    )
    assert totals == [
        (name, 10, 802) if name == "C" else (name, 8, 800) for name in TICKERS
    ]
    assert rows_of(warehouse.progress(), "ticker", "fact_rows", "volume_sum") == totals


def test_file_count_stays_bounded_over_many_batches(spark, store, set_conf):
    set_conf(GRACE_PERIOD_SETTING, 0)
    file_counts = set()
    for _ in range(50):
        store.apply(lambda tx: tx.replace("state", spark.range(1, numPartitions=1)))
        file_counts.add(len(list_store_files(store)))
    assert len(file_counts) == 1 and store.snapshot().version == 50


def test_vacuum_retains_files_within_grace_period_and_in_flight_writes(spark, store):
    def make_value_df(value):
        return spark.range(2).selectExpr("id AS day", f"{value} AS value")

    store.apply(lambda tx: tx.append("a", make_value_df(1), "day"))
    snapshot_df = store.read("a")
    store.begin().append("stopped", make_value_df(0))
    assert any(Path(store.folder, "stopped").iterdir())
    store.apply(lambda tx: tx.replace_partitions("a", make_value_df(2).limit(1), "day"))
    assert not any(Path(store.folder, "stopped").iterdir())
    active_tx = store.begin()
    active_tx.append("b", make_value_df(3))

    assert store.vacuum(grace_seconds=600) == CleanupResult()
    assert rows_of(snapshot_df, "value") == [(1,), (1,)]
    freed = store.vacuum(grace_seconds=0)
    assert (
        freed.files == 2
        and freed.bytes > 0
        and store.vacuum(grace_seconds=0) == CleanupResult()
    )
    active_tx.commit()
    assert store.unused_paths() == [store.commit_file(2)]
    assert [rows_of(store.rows_on_disk(table), "value") for table in "ab"] == [
        [(1,), (2,)],
        [(3,), (3,)],
    ]


def test_vacuum_reports_but_does_not_delete_files_from_other_runs(spark, store):
    for _ in range(2):
        store.apply(lambda tx: tx.replace("a", spark.range(1)))
    Path(store.folder, "a", "notes.txt").write_text("not the store's")
    before = list_store_files(store)
    superseded = store.unused_paths()
    WriteTracker.of.cache_clear()
    assert TableStore(spark, store.folder).vacuum(grace_seconds=0) == CleanupResult(
        left_over=tuple(superseded)
    )
    assert len(superseded) == 2 and list_store_files(store) == before


def test_new_process_identifies_reclaimable_paths_while_jobs_run(spark, store):
    store.apply(lambda tx: tx.replace("a", spark.range(1)))
    [superseded] = store.snapshot().folders("a")
    crashed_tx = store.begin()
    active_tx = store.begin()
    crashed_tx.append("b", spark.range(1))
    WriteTracker.of.cache_clear()
    reopened_store = TableStore(spark, store.folder)
    reopened_store.apply(lambda tx: tx.replace("a", spark.range(2)))
    active_tx.append("c", spark.range(1))
    Path(store.folder, "a", "notes.txt").write_text("not the store's")

    assert [
        unused.path for unused in reopened_store.reclaimable(grace_seconds=600)
    ] == crashed_tx.folders("b")
    reclaimable = reopened_store.reclaimable(grace_seconds=0)
    assert [unused.path for unused in reclaimable] == [
        store.commit_file(1),
        superseded,
        *crashed_tx.folders("b"),
    ]
    assert all(
        unused.files > 0 and unused.bytes > 0 and Path(unused.path).exists()
        for unused in reclaimable
    )


@pytest.fixture
def written(monkeypatch):
    """Return a list that records the table name of each subsequent write."""
    table_names = []

    def spy_write_parquet(df, folder, *args):
        table_names.append(Path(folder).parent.name)
        write_parquet(df, folder, *args)

    monkeypatch.setattr("barcube.sources.store.write_parquet", spy_write_parquet)
    return table_names


def test_multi_bucket_initial_load_writes_backfill_tables_once(
    spark, store, set_conf, written
):
    set_conf(KEYS_PER_BUCKET_SETTING, 3)
    settings = LoadSettings(
        window=WindowGeometry(2, 1, 0, 2), keep_latest=0, allow_backfill=True
    )
    bars = assign_seq(bar(ticker, minute) for ticker in TICKERS for minute in range(3))
    Warehouse(spark, store.folder, settings).load_bars(make_df(spark, bars), "punctual")
    for table, expected_count in {
        tables.FACTS: 48,
        tables.DIM_WINDOW: 24,
        tables.LOADED_BARS: 36,
    }.items():
        assert len(store.snapshot().folders(table)) > 2
        assert (written.count(table), store.read(table).count()) == (1, expected_count)


def test_indicators_are_written_once_and_backfill_preserves_unaffected_rows(
    spark, store, set_conf, forbid_broadcasts, written
):
    set_conf(KEYS_PER_BUCKET_SETTING, 3)
    on_time = [
        bar(ticker, minute)
        for ticker in TICKERS
        for minute in (0, 2, MINUTES_PER_DAY, 3 * MINUTES_PER_DAY)
    ]
    late = [
        *(bar(ticker, 1) for ticker in TICKERS[:6]),
        bar("G", 2 * MINUTES_PER_DAY, 12),
        bar("H", MINUTES_PER_DAY + 1, 12),
    ]
    bars = assign_seq(on_time + late)
    store.apply(partial(bar_tables.store_indicators, bars=make_df(spark, bars[:48])))
    assert written == [bar_tables.INDICATORS]
    forbid_broadcasts()
    store.apply(partial(bar_tables.backfill_indicators, late=make_df(spark, bars[48:])))
    assert rows_of(
        store.read(bar_tables.INDICATORS), "seq", *MEASURES
    ) == brute_force.compute_all_measures(bars)


def test_multi_bucket_initial_load_writes_lookback_state_once(
    spark, store, set_conf, written
):
    set_conf(KEYS_PER_BUCKET_SETTING, 3)
    warehouse = Warehouse(
        spark, store.folder, LoadSettings(keep_latest=0, maintain_cuboids=False)
    )
    warehouse.load_bars(
        make_df(spark, assign_seq(bar(ticker, 0) for ticker in TICKERS)), "first"
    )
    assert len(store.snapshot().folders(tables.LOOKBACK_STATE)) > 2
    assert (
        written.count(tables.LOOKBACK_STATE),
        store.read(tables.LOOKBACK_STATE).count(),
    ) == (1, len(TICKERS))
