from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barcube import schemas
from barcube.plans import streams, streams_sql
from barcube.streaming.windows import FINAL_WINDOWS, final_windows
from tests.awkward_data import generate_edge_case_tables
from tests.building import assign_seq, make_arrow_table, bar, write_dataset
from tests.comparing import rows_of, run_sql


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_windows_include_all_on_time_bars_and_may_include_late_bars(
    spark, data_root, tmp_path, tables
):
    input_tables = generate_edge_case_tables() if tables == "awkward" else {}
    data_dir = (
        str(data_root / "sf0.001")
        if tables == "sample"
        else write_dataset(tmp_path, **input_tables)
    )
    emitted = rows_of(streams.stream_final_windows(spark, data_dir))
    aggregates_by_window = {row[:3]: row[3:] for row in emitted}
    assert len(aggregates_by_window) == len(emitted) and bool(aggregates_by_window) == (
        tables != "empty"
    )
    for row in run_sql(streams_sql.TIMELY_WINDOWS, data_dir).to_pylist():
        *window_key, bar_count, volume, mean, high, low, late_count = row.values()
        aggregates = aggregates_by_window.pop(tuple(window_key), None)
        if aggregates is None:
            assert bar_count < 20
        else:
            assert max(bar_count, 20) <= aggregates[0] <= bar_count + late_count
            assert aggregates[0] > bar_count or aggregates == (
                bar_count,
                volume,
                pytest.approx(mean),
                high,
                low,
            )
    assert not aggregates_by_window


def test_window_is_emitted_exactly_once_across_restarts_then_evicted_from_state(
    spark, store, tmp_path, monkeypatch
):
    # The start time is before the Unix epoch and falls in New York's 02:00 DST gap.
    start = datetime(1969, 4, 27, 2)
    input_dir = tmp_path / "feed"
    checkpoint_dir = Path(store.folder, "_streams", f"{FINAL_WINDOWS}-0")
    input_dir.mkdir()

    def process_batch(*bars):
        rows = assign_seq(
            bar(ticker, start + timedelta(minutes=minute), close)
            for ticker, minute, close in bars
        )
        pq.write_table(
            make_arrow_table(rows, schemas.BARS),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        job = final_windows(minutes=10, slide_minutes=5, wait_minutes=3, min_bars=2)
        job.catch_up(
            spark.readStream.schema(schemas.BARS).parquet(str(input_dir)), store
        )
        return rows_of(
            store.read(FINAL_WINDOWS), "minute(window_end_ts)", "bar_count", "close_avg"
        )

    def fail_after_emitting(change, delivery, original_apply=store.apply):
        if original_apply(change, delivery):
            raise ConnectionError

    assert (
        process_batch(("A", 6, 10), ("A", 7, 20), ("B", 12.99, 1), ("B", 99, None))
        == []
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "apply", fail_after_emitting)
        process_batch(("A", 2, 60), ("B", 13, 1))
    assert process_batch(("A", 8, 90)) == [(10, 3, 30)]
    assert process_batch(("C", 500, 1)) == [
        (10, 3, 30),
        (15, 2, 1),
        (15, 3, 40),
        (20, 2, 1),
    ]
    assert rows_of(
        spark.read.format("statestore").load(str(checkpoint_dir)), "key.ticker"
    ) == [("C",), ("C",)]
