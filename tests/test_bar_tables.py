from functools import partial

import pyarrow.parquet as pq

from barcube.schemas import MEASURES
from barcube.warehouse import bar_tables
from tests import brute_force
from tests.awkward_data import generate_edge_case_bars
from tests.building import assign_seq, bar, make_df
from tests.comparing import rows_of

MINUTES_PER_DAY = 24 * 60


def test_archiving_overwrites_only_date_partitions_in_batch(spark, store):
    bars = assign_seq(
        map(
            bar,
            "BBAAaA",
            [
                MINUTES_PER_DAY,
                0,
                0,
                2 * MINUTES_PER_DAY,
                MINUTES_PER_DAY + 1,
                MINUTES_PER_DAY,
            ],
        )
    )
    for batch in (bars[:4], bars[4:], bars[4:]):
        store.apply(partial(bar_tables.archive_bars, bars=make_df(spark, batch)))

    expected = [bars[index]["seq"] for index in (2, 1, 5, 4, 3)]
    assert rows_of(bar_tables.read_archive(store.snapshot()), "row_no", "seq") == list(
        enumerate(expected, 1)
    )
    partition_dirs = sorted(
        store.snapshot().folders(bar_tables.ARCHIVE), key=lambda path: path[-10:]
    )
    assert [
        seq for path in partition_dirs for seq in pq.read_table(path)["seq"].to_pylist()
    ] == expected


def test_merge_corrections_replaces_entire_row_and_is_idempotent(spark, store):
    bars = assign_seq(
        [
            bar("A", 0, 1, trade_count=5),
            bar("A", MINUTES_PER_DAY, 2),
            bar(" a", 0, 3),
            bar("A", 0, None),
        ]
    )
    for batch in (bars[:2], bars[1:], bars):
        store.apply(partial(bar_tables.merge_corrections, bars=make_df(spark, batch)))
    latest_df = store.read(bar_tables.LATEST_BARS)
    assert rows_of(latest_df, "close_price", "trade_count", "versions") == [
        (2, None, 1),
        (3, None, 2),
    ]


def test_merge_corrections_handles_out_of_order_batches(spark, store):
    bars = assign_seq([bar("A", 0, 1), bar("B", 0, 2), bar("A", 0, 3), bar("C", 0, 4)])
    for batch in (bars[2:], bars[:2]):
        store.apply(partial(bar_tables.merge_corrections, bars=make_df(spark, batch)))
    assert rows_of(store.read(bar_tables.LATEST_BARS), "close_price", "versions") == [
        (2, 1),
        (3, 2),
        (4, 1),
    ]


def test_backfilling_late_bars_matches_full_recompute(spark, store):
    bars = generate_edge_case_bars(seed=8)
    store.apply(partial(bar_tables.store_indicators, bars=make_df(spark, bars[6:])))
    for late_bars, new_bars in [
        (bars[:3], bars[:3]),
        (bars[:6], bars[3:6]),
        (bars[:6], []),
    ]:
        changes_df = store.apply(
            partial(bar_tables.backfill_indicators, late=make_df(spark, late_bars))
        )
        inserted_seqs = {
            row.seq for row in changes_df.filter("action = 'inserted'").collect()
        }
        assert inserted_seqs == {
            row[0] for row in brute_force.compute_all_measures(new_bars)
        }
    assert rows_of(
        store.read(bar_tables.INDICATORS), "seq", *MEASURES
    ) == brute_force.compute_all_measures(bars)
