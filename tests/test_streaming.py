"""Test that streaming results are consistent across micro-batch boundaries, restarts and replays."""

from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barcube import schemas
from barcube.settings import WindowGeometry
from barcube.sources.bar_files import summarize_ingested_files
from barcube.streaming import indicators, intake, replay, windows
from barcube.streaming.files import watch_files
from tests import brute_force
from tests.awkward_data import generate_edge_case_bars
from tests.building import (
    MARKET_OPEN,
    assign_seq,
    make_arrow_table,
    bar,
    to_csv_lines,
    make_df,
    generate_random_walk,
)
from tests.comparing import in_order, rows_of


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that writes bars to a source directory and returns a streaming DataFrame over it."""
    source_dir = tmp_path / "feed"
    source_dir.mkdir()

    def write_batch(bars):
        staging_path = source_dir / "_arriving"
        pq.write_table(make_arrow_table(bars, schemas.BARS), staging_path)
        staging_path.rename(source_dir / f"{bars[0]['seq']}.parquet")
        return spark.readStream.schema(schemas.BARS).parquet(str(source_dir))

    return write_batch


def test_failed_batch_is_reprocessed_once_after_restart(store, feed):
    bars = assign_seq(generate_random_walk("A", 50))
    job = indicators.indicators_on_arrival()

    def write_then_fail(transaction, batch_df):
        job.step(transaction, batch_df)
        raise ConnectionError

    job.catch_up(feed(bars[:25]), store)
    stream_df = feed(bars[25:])
    with pytest.raises(StreamingQueryException):
        replace(job, step=write_then_fail).catch_up(stream_df, store)
    assert store.read(indicators.LIVE_INDICATORS).count() == 25

    job.catch_up(stream_df, store)
    actual = rows_of(store.read(indicators.LIVE_INDICATORS), "seq", *schemas.MEASURES)
    assert actual == brute_force.compute_all_measures(bars)
    assert store.read("live_indicators_tails").count() == 19


def test_retrying_committed_batch_is_idempotent(store, feed, monkeypatch):
    job = intake.validate_bars()
    stream_df = feed(assign_seq(generate_random_walk("A", 5)))
    original_apply = store.apply

    def commit_then_fail(*args):
        original_apply(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "apply", commit_then_fail)
        job.catch_up(stream_df, store)
    job.catch_up(stream_df, store)
    assert (
        store.read(intake.VALID_BARS).count(),
        store.read(intake.QUARANTINED_BARS).count(),
    ) == (5, 0)


def test_running_query_updates_table_as_bars_arrive(store, feed):
    def collect_open_close_prices():
        return rows_of(
            windows.read_tumbling_windows(store.snapshot()), "open_price", "close_price"
        )

    bars = assign_seq([bar("A", 7, close=2), bar("A", 3, close=1)])
    query = windows.tumbling_windows().start(
        feed(bars[:1]), store, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert collect_open_close_prices() == [(2, 2)]
        feed(bars[1:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_open_close_prices() == [(1, 2)]


def test_count_windows_do_not_depend_on_batch_boundaries(store, step):
    bars = sorted(generate_edge_case_bars(seed=4), key=lambda row: row["seq"])
    geometry = WindowGeometry(9, 4, 2, 3)
    for start, end in [(0, 1), (1, 1), (1, 40), (40, 43), (43, None)]:
        step(windows.count_windows_on_arrival(geometry), bars[start:end])
    assert rows_of(
        store.read(windows.COUNT_WINDOWS), "ticker", "window_no", "bar_seqs"
    ) == in_order(
        (ticker, window_no, [row["seq"] for row in window_bars])
        for ticker, window_no, window_bars in brute_force.compute_closed_windows(
            bars, geometry, order=["seq"]
        )
    )


def test_bars_are_buffered_until_watermark_passes(store, step):
    bars = assign_seq(
        bar("A", minute, close=minute + 1) for minute in (0, 5, 12, 2, 1.5, 30)
    )
    job = indicators.indicators_in_time_order()
    assert [step(job, bars[:3]), step(job, bars[3:5]), step(job, bars[5:])] == [1, 1, 2]
    assert store.apply(indicators.release_waiting) == 1

    assert rows_of(store.read(indicators.TOO_LATE_BARS), "seq") == [(bars[4]["seq"],)]
    actual = rows_of(
        store.read(indicators.ORDERED_INDICATORS), "seq", *schemas.MEASURES
    )
    assert actual == brute_force.compute_all_measures(bars[:4] + bars[5:])
    with pytest.raises(ValueError, match="released"):
        step(job, [])


def test_late_bar_merges_session_windows_across_midnight(store, step):
    midnight = datetime(2025, 1, 3)
    session_gap = timedelta(minutes=5)
    next_session_ts = midnight + 2 * session_gap + timedelta(seconds=1)
    bars = assign_seq(
        bar("A", ts)
        for ts in (
            MARKET_OPEN,
            midnight - session_gap,
            midnight + session_gap,
            next_session_ts,
            midnight,
        )
    )
    step(windows.bursts(), bars[:4])
    step(windows.bursts(), bars[4:])
    assert rows_of(
        store.read(windows.SESSION_WINDOWS),
        "window_start_ts",
        "window_end_ts",
        "bar_count",
    ) == [
        (MARKET_OPEN, MARKET_OPEN, 1),
        (midnight - session_gap, midnight + session_gap, 3),
        (next_session_ts, next_session_ts, 1),
    ]


def test_each_csv_file_is_ingested_once_across_restarts(spark, store, tmp_path):
    source_dir = tmp_path / "csv"
    source_dir.mkdir()
    # The second file is synthetic, with a deliberately invalid header.
    files = [
        to_csv_lines([bar("A", 0), bar("A", 1, close=None)]),
        ["when,what", "1,2"],
        to_csv_lines([bar("B", 0)] * 2),
    ]
    for file_index, lines in enumerate(files):
        (source_dir / f"{file_index}.csv").write_text("\n".join(lines))
        intake.ingest_bar_files().catch_up(watch_files(spark, str(source_dir)), store)
    totals = rows_of(
        summarize_ingested_files(store.snapshot()),
        "file_id",
        "accepted_rows",
        "rejected_rows",
        "volume_sum",
    )
    assert totals == [(1, 1, 1, 100), (2, 0, 1, 0), (3, 2, 0, 200)]


def test_replay_rejects_store_it_already_wrote_to(spark, store):
    bars_df = make_df(spark, assign_seq([bar("A", 0)]))
    replay(intake.drop_repeats(), bars_df, store)
    with pytest.raises(ValueError, match="already written"):
        replay(intake.drop_repeats(), bars_df, store)
