"""The live series reflects stock dimension changes and matches a recomputed star join."""

from collections import defaultdict
from datetime import date

import pytest

from barcube import schemas
from barcube.settings import LoadSettings, WindowGeometry
from barcube.streaming import interleaved
from barcube.streaming.stock_changes import (
    CURRENT_SERIES,
    read_current_series,
    series_with_stock_changes,
)
from barcube.warehouse import Warehouse
from barcube.warehouse.tables import DIM_STOCK
from tests import brute_force
from tests.building import assign_seq, make_df, generate_random_walk, stock
from tests.comparing import assert_same_rows, in_order, rows_of

SETTINGS = LoadSettings(window=WindowGeometry(4, 2, 0, 4))
REQUESTS = [
    (1, "apex", "volume_sum", None, None, None),
    (2, "sector", "volume_avg", None, "Tools", None),
    (3, "sector", "sma_sum", None, "Food", None),
    (4, "company_sector", "sma_avg", "NEW", "UNKNOWN", None),
]
RANDOM_WALKS = (
    generate_random_walk("A", 14)
    + generate_random_walk("B", 8)
    + generate_random_walk("NEW", 12)
)
BARS = assign_seq(sorted(RANDOM_WALKS, key=lambda row: row["ts"]))


def series_by_brute_force(bars, sectors, requests):
    sma = {
        row[0]: row[5] for row in brute_force.compute_all_measures(bars, order=["seq"])
    }
    groups = defaultdict(list)
    for ticker, _, window_bars in brute_force.compute_closed_windows(
        bars, SETTINGS.window, order=["seq"]
    ):
        for request_id, _, metric, company, sector, _ in requests:
            for row in (
                window_bars
                if company in (None, ticker) and sector in (None, sectors[ticker])
                else ()
            ):
                groups[request_id, row["ts"], metric].append(
                    row["volume"] if "volume" in metric else sma[row["seq"]]
                )
    return in_order(
        (*key, float(sum(vals)) / (len(vals) if "avg" in key[2] else 1))
        for key, vals in groups.items()
    )


@pytest.fixture
def batch(spark, store):
    Warehouse(spark, store.folder).import_stocks(
        make_df(spark, [stock(1, "A"), stock(2, "B")], schemas.STOCKS)
    )

    def make_step(bars=(), updates=(), requests=REQUESTS):
        job = series_with_stock_changes(
            make_df(spark, requests, schemas.DASHBOARD_REQUESTS), SETTINGS
        )
        master = [
            (row_id, date(2025, 1, 1), ticker, None, sector)
            for row_id, (ticker, sector) in enumerate(updates)
        ]
        return lambda tx: job.step(
            tx,
            interleaved(make_df(spark, bars), make_df(spark, master, schemas.MASTER)),
        )

    return make_step


def test_series_reflects_current_stock_dimension_after_each_batch(
    store, batch, monkeypatch
):
    monkeypatch.setattr("barcube.sources.store._FOLDERS_TO_UNITE", 3)
    sectors = {"A": "Tools", "B": "Tools", "NEW": "UNKNOWN"}
    seen = []
    other_requests = [*REQUESTS[2:], (5, "sector", "volume_sum", None, "UNKNOWN", None)]
    for bars, updates, requests in [
        (BARS[:20], [], REQUESTS),
        ([], [("A", "Toys"), ("A", "Food"), ("NEW", "Tools")], REQUESTS),
        (BARS[20:], [("B", "Food"), ("NEW", "UNKNOWN")], REQUESTS),
        ([], [("A", "UNKNOWN")], other_requests),
    ]:
        store.apply(batch(bars, updates, requests))
        seen = seen + bars
        sectors = sectors | dict(updates)
        expected = series_by_brute_force(seen, sectors, requests)
        assert_same_rows(rows_of(read_current_series(store.snapshot())), expected)
        assert rows_of(store.read(DIM_STOCK), "ticker", "sector") == sorted(
            sectors.items()
        )


def test_stock_update_is_atomic_and_does_not_rewrite_unaffected_series(store, batch):
    store.apply(batch(BARS))
    before = store.snapshot()
    batch(updates=[("A", "Food")])(store.begin())
    assert rows_of(store.read(DIM_STOCK)) == rows_of(before.read(DIM_STOCK))
    store.apply(batch(updates=[("B", "Tools"), ("UNTRADED", "Toys")]))
    assert store.snapshot().folders(CURRENT_SERIES) == before.folders(CURRENT_SERIES)
    assert store.read(DIM_STOCK).count() == 4
