"""Cuboids restated after stock dimension changes match a full reload."""

from collections import defaultdict
from dataclasses import replace
from datetime import date

import pytest

from barcube import schemas
from barcube.operators import lattice
from barcube.settings import LoadSettings, WindowGeometry
from barcube.sources.buckets import KEYS_PER_BUCKET_SETTING
from barcube.streaming import interleaved
from barcube.streaming.stock_changes import load_with_stock_changes
from barcube.warehouse import Warehouse
from barcube.warehouse.tables import CUBOIDS, DIM_STOCK, FACTS, TICKER_TOTALS
from tests import brute_force
from tests.building import assign_seq, make_df, generate_random_walk, stock
from tests.comparing import in_order, rows_of

BASE_SETTINGS = LoadSettings(
    window=WindowGeometry(4, 2, 0, 4), keep_latest=3, run_date=date(2025, 2, 3)
)
FOLLOWING = replace(BASE_SETTINGS, follow_stocks=True)
RANDOM_WALKS = (
    generate_random_walk("A", 14)
    + generate_random_walk("B", 8)
    + generate_random_walk("NEW", 12)
)
BARS = assign_seq(sorted(RANDOM_WALKS, key=lambda row: row["ts"]))
STOCK_ATTRIBUTES = {
    "A": ("A Works", "Tools", "Hammers"),
    "B": ("B Works", "Tools", "Hammers"),
    "NEW": ("NEW", "UNKNOWN", "UNKNOWN"),
}
A_RECLASSIFIED = {"A": ("A Works", "Food", "Bread")}


def lattice_by_brute_force(bars, attrs):
    sma = {
        row[0]: row[5] for row in brute_force.compute_all_measures(bars, order=["seq"])
    }
    facts = defaultdict(list)
    for ticker, _, window_bars in brute_force.compute_closed_windows(
        bars, BASE_SETTINGS.window, order=["seq"]
    ):
        for cuboid, group_cols in lattice.CUBOIDS.items():
            values = (
                value if name in group_cols else None
                for name, value in zip(lattice.DIMENSIONS, attrs[ticker])
            )
            facts[cuboid, *values] += [
                (row["volume"], sma[row["seq"]], row["ts"]) for row in window_bars
            ]
    columns = {group: zip(*group_facts) for group, group_facts in facts.items()}
    return in_order(
        (*group, len(times), sum(volumes), sum(smas), max(times))
        for group, (volumes, smas, times) in columns.items()
    )


def collect_lattice_totals(warehouse):
    agg_cols = ("row_count", "volume_sum", "sma_sum", "tick_timestamp")
    return rows_of(warehouse.lattice(), "cuboid", *lattice.DIMENSIONS, *agg_cols)


@pytest.fixture
def master(spark):
    def make_master_df(updates):
        rows = [
            (row_id, date(2025, 1, 1), ticker, *attrs)
            for row_id, (ticker, attrs) in enumerate(updates.items())
        ]
        return make_df(spark, rows, schemas.MASTER)

    return make_master_df


@pytest.fixture
def warehouse_with(spark, store):
    def open_warehouse(settings, bars=()):
        warehouse = Warehouse(spark, store.folder, settings)
        warehouse.import_stocks(
            make_df(spark, [stock(1, "A"), stock(2, "B")], schemas.STOCKS)
        )
        if bars:
            warehouse.load_bars(make_df(spark, bars), f"from {bars[0]['seq']}")
        return warehouse

    return open_warehouse


def test_live_cuboids_reflect_current_stock_dimension_after_each_batch(
    spark, warehouse_with, master
):
    warehouse = warehouse_with(BASE_SETTINGS)
    job = load_with_stock_changes(BASE_SETTINGS)
    attrs = STOCK_ATTRIBUTES
    seen = []
    batches = [
        ([], {"B": ("B Works", "Toys", "Kites")}),
        (BARS[:20], {}),
        ([], A_RECLASSIFIED | {"NEW": ("A Works", "Food", "Cake")}),
        (BARS[20:], {"B": ("B Works", "Food", "Bread")}),
        # Reclassifying the ticker with the latest bar lowers the max timestamp of its former groups.
        ([], {"A": STOCK_ATTRIBUTES["A"]}),
    ]
    for batch_id, (bars, updates) in enumerate(batches):
        for _ in ("first run", "replay"):
            job.commit_batch(
                warehouse.store,
                interleaved(make_df(spark, bars), master(updates)),
                batch_id,
            )
        seen, attrs = seen + bars, attrs | updates
        assert collect_lattice_totals(warehouse) == lattice_by_brute_force(seen, attrs)
    assert warehouse.table(FACTS).count() == 3


def test_master_file_loads_and_scd2_updates_restate_totals_regardless_of_job_settings(
    warehouse_with, master, tmp_path
):
    warehouse_with(FOLLOWING, BARS)
    warehouse = warehouse_with(BASE_SETTINGS)
    (tmp_path / "master.csv").write_text(
        "ticker,company_name,sector,industry,exchange\na,A Works,Food,Bread,NYSE"
    )
    warehouse.load_stocks(str(tmp_path / "master.csv"))
    assert collect_lattice_totals(warehouse) == lattice_by_brute_force(
        BARS, STOCK_ATTRIBUTES | A_RECLASSIFIED
    )
    warehouse.apply_master(master(STOCK_ATTRIBUTES), keep_history=True)
    assert collect_lattice_totals(warehouse) == lattice_by_brute_force(
        BARS, STOCK_ATTRIBUTES
    )


def test_reclassification_is_atomic_and_rewrites_only_affected_buckets(
    warehouse_with, master, set_conf, monkeypatch
):
    set_conf(KEYS_PER_BUCKET_SETTING, 8)
    warehouse = warehouse_with(
        FOLLOWING,
        assign_seq(row for n in range(60) for row in generate_random_walk(f"T{n}", 4)),
    )
    before = warehouse.store.snapshot()
    update_df = master({"T7": ("T7", "Food", "Bread")})

    def count_rewritten(table):
        return len(
            set(before.folders(table)) - set(warehouse.store.snapshot().folders(table))
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("barcube.warehouse.cuboids._replace_groups", lambda *_: 1 / 0)
        warehouse.apply_master(update_df)
    assert count_rewritten(DIM_STOCK) == 0
    warehouse.apply_master(master(A_RECLASSIFIED))
    assert count_rewritten(CUBOIDS) == count_rewritten(TICKER_TOTALS) == 0
    warehouse.apply_master(update_df)
    assert (
        count_rewritten(TICKER_TOTALS) == 1
        and 0 < count_rewritten(CUBOIDS) < len(before.folders(CUBOIDS)) / 4
    )
    assert rows_of(warehouse.cuboid("sector"), "sector", "row_count") == [
        ("Food", 4),
        ("UNKNOWN", 236),
    ]


def test_restate_merges_ticker_totals_loaded_under_different_attributes(
    warehouse_with, master
):
    settings = replace(BASE_SETTINGS, keep_latest=0, allow_backfill=True)
    assert warehouse_with(settings).restate() == 0
    warehouse_with(settings, BARS[:20]).apply_master(master(A_RECLASSIFIED))
    warehouse = warehouse_with(settings, BARS[20:])
    expected = lattice_by_brute_force(BARS, STOCK_ATTRIBUTES | A_RECLASSIFIED)
    assert collect_lattice_totals(warehouse) != expected
    assert [warehouse.restate(), warehouse.restate()] == [1, 0]
    assert collect_lattice_totals(warehouse) == expected


def test_restate_and_follow_stocks_require_ticker_totals(warehouse_with):
    warehouse = warehouse_with(BASE_SETTINGS, BARS[:20])
    with pytest.raises(ValueError, match="follow_stocks"):
        warehouse.restate()
    warehouse.store.apply(lambda transaction: transaction.notes.pop("follow_stocks"))
    with pytest.raises(ValueError, match="follow_stocks"):
        warehouse_with(FOLLOWING, BARS[20:])
