"""The time-ordered stream detects late bars and computes measures in one pass per batch, for any series length."""

import random
from datetime import timedelta
from pathlib import Path

from barcube.operators.series import ROWS_PER_TASK_SETTING
from barcube.schemas import MEASURES
from barcube.sources import files
from barcube.sources.buckets import KEYS_PER_BUCKET_SETTING, TableBuckets
from barcube.streaming import indicators
from tests import brute_force
from tests.building import assign_seq, bar, generate_random_walk
from tests.comparing import rows_of


def test_batch_is_shuffled_once_without_full_intermediate_copy(
    store, step, monkeypatch, capsys
):
    writes = []

    def write_and_count(df, folder, *args):
        files.write_parquet(df, folder, *args)
        df.explain()
        writes.append(
            (
                df.sparkSession.read.schema(df.schema).parquet(folder).count(),
                capsys.readouterr().out,
            )
        )

    for module in ("store", "scratch"):
        monkeypatch.setattr(f"barcube.sources.{module}.write_parquet", write_and_count)
    assert (
        step(
            indicators.indicators_in_time_order(),
            assign_seq(generate_random_walk("A", 200)),
        )
        == 190
    )
    assert [
        plan.count("Exchange ") for row_count, plan in writes if row_count > 19
    ] == [1]


def test_route_writes_one_file_per_bucket_regardless_of_input_partitions(
    spark, store, set_conf
):
    set_conf(KEYS_PER_BUCKET_SETTING, 100)
    df = spark.range(0, 400, numPartitions=5).selectExpr("string(id) AS ticker")
    store.apply(
        lambda tx: TableBuckets(tx, "kept", df)
        .sized_for(400)
        .route(df, "true", ["ticker"])
    )
    assert [
        len(list(Path(folder).glob("*.parquet")))
        for folder in store.snapshot().folders("kept")
    ] == [1] * 4
    assert rows_of(store.read("kept"), "ticker") == rows_of(df)


def test_skewed_series_across_buckets_match_row_by_row_processing(
    store, step, set_conf
):
    set_conf(ROWS_PER_TASK_SETTING, 60)
    set_conf(KEYS_PER_BUCKET_SETTING, 1)
    rng = random.Random(3)
    walks = (
        generate_random_walk("A", 300)
        + generate_random_walk("A", 300, seed=1)
        + generate_random_walk("B", 50)
        + generate_random_walk("C", 5)
    )
    walks.sort(
        key=lambda row: row["ts"]
        + timedelta(minutes=rng.choice([0, 0, 0, 9, 10.5, 11.5, 170]))
    )
    # One bar far ahead in event time advances the watermark, making the bars in the next several chunks late.
    bars = assign_seq([*walks[:350], bar("A", 270), *walks[350:], bar("B", 400)])
    max_ts_by_ticker, accepted, late = {}, [], []
    for row in bars:
        max_ts_by_ticker[row["ticker"]] = max(
            row["ts"], max_ts_by_ticker.get(row["ticker"], row["ts"])
        )
        (
            late
            if row["ts"] < max_ts_by_ticker[row["ticker"]] - timedelta(minutes=10)
            else accepted
        ).append(row)

    job = indicators.indicators_in_time_order()
    emitted_count = (
        step(job, bars[:300][::-1])
        + step(job, bars[300:])
        + store.apply(indicators.release_waiting)
    )
    assert emitted_count == len(accepted)
    assert rows_of(store.read(indicators.TOO_LATE_BARS), "seq", "volume") == [
        (r["seq"], r["volume"]) for r in late
    ]
    assert rows_of(
        store.read(indicators.ORDERED_INDICATORS), "seq", *MEASURES
    ) == brute_force.compute_all_measures(accepted)


def test_handles_long_series_with_no_valid_bars(step, set_conf):
    set_conf(ROWS_PER_TASK_SETTING, 20)
    bars = assign_seq(
        [
            *(bar("A", minute, volume=None) for minute in range(30)),
            bar("B", 0),
            bar("B", 10),
        ]
    )
    assert step(indicators.indicators_in_time_order(), bars) == 1
