"""Tests that drill-through lookups return exactly the matching facts while scanning few extra rows."""

from datetime import timedelta

import duckdb
import pytest

from barcube.operators import joins
from barcube.settings import LoadSettings
from barcube.sources.files import ROWS_PER_GROUP_SETTING
from barcube.warehouse import Warehouse
from barcube.warehouse.tables import FACTS
from tests import brute_force
from tests.building import assign_seq, make_df, generate_random_walk
from tests.comparing import collect_plan_metrics, rows_of


def count_scanned_fact_rows(df):
    scans = (
        (node, metrics)
        for node, metrics in collect_plan_metrics(df)
        if node.nodeName().startswith("Scan")
    )
    return sum(
        metrics["numOutputRows"]
        for node, metrics in scans
        if "bar_key" in list(node.schema().fieldNames())
    )


def test_lookups_skip_most_row_groups_across_initial_compacted_and_incremental_loads(
    spark, set_conf, monkeypatch
):
    set_conf(ROWS_PER_GROUP_SETTING, 500)
    monkeypatch.setattr("barcube.sources.store._FOLDERS_TO_UNITE", 2)
    walks = (
        generate_random_walk(f"T{n:02d}", 200, step=timedelta(minutes=6))
        for n in range(100)
    )
    bars = assign_seq(
        sorted((row for walk in walks for row in walk), key=lambda row: row["ts"])
    )
    warehouse = Warehouse(
        spark, settings=LoadSettings(keep_latest=0, maintain_cuboids=False)
    )
    for batch_id, batch in enumerate(
        [bars[:10_000], bars[10_000:15_000], bars[15_000:]]
    ):
        warehouse.load_bars(make_df(spark, batch), str(batch_id))

    windows = sorted(
        brute_force.compute_closed_windows(bars),
        key=lambda window: (window[1], window[0]),
    )
    facts = [
        (key, ticker, window_no, row["seq"])
        for key, (ticker, window_no, window_bars) in enumerate(windows, 1)
        for row in window_bars
    ]
    sparse_window_ids = range(7, 2800, 250)
    lookups = [
        ({"company": " T42 "}, lambda key, ticker, window_no: ticker == "T42", 0.03),
        ({"window_ids": [2750]}, lambda key, ticker, window_no: key == 2750, 0.02),
        (
            {"window_ids": sparse_window_ids},
            lambda key, ticker, window_no: key in sparse_window_ids,
            0.12,
        ),
        (
            {"ticker": "t07", "window_nos": [1, 28, 99]},
            lambda key, ticker, window_no: ticker == "T07" and window_no in (1, 28),
            0.02,
        ),
    ]
    for filters, predicate, max_scan_fraction in lookups:
        result_df = warehouse.find_facts(**filters)
        expected = [
            (key, ticker, seq)
            for key, ticker, window_no, seq in facts
            if predicate(key, ticker, window_no)
        ]
        assert rows_of(result_df, "window_key", "ticker", "seq") == expected
        assert (
            0
            < len(expected)
            <= count_scanned_fact_rows(result_df)
            < max_scan_fraction * len(facts)
        )

    file_globs = [
        f"{folder}/*.parquet" for folder in warehouse.store.snapshot().folders(FACTS)
    ]
    bloom_excludes = duckdb.execute(
        "FROM parquet_bloom_probe(?, 'stock_key', 43)", [file_globs]
    ).df()["bloom_filter_excludes"]
    assert len(bloom_excludes) > 150 and bloom_excludes.mean() > 0.95

    assert (
        warehouse.find_facts(company="t42").isEmpty()
        and warehouse.find_facts(window_ids=[]).isEmpty()
    )
    with pytest.raises(ValueError, match="within a ticker"):
        warehouse.find_facts(window_nos=[1])
    monkeypatch.setattr(joins, "_MAX_PUSHED_KEYS", 0)
    assert (
        rows_of(warehouse.find_facts(**filters), "window_key", "ticker", "seq")
        == expected
    )
