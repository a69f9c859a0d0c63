"""Test initial and incremental warehouse loads, fact pruning and full refreshes."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from barcube import schemas
from barcube.functions.columns import derive
from barcube.operators import facts
from barcube.operators.dashboard import build_single_request
from barcube.operators.window_queries import CatalogQuery
from barcube.settings import IndicatorPeriods, LoadSettings, WindowGeometry
from barcube.warehouse import LoadReport, Warehouse, load
from barcube.warehouse.backfill import BackfillReport
from barcube.warehouse.tables import (
    DIM_STOCK,
    DIM_TIME,
    DIM_WINDOW,
    FACTS,
    LOOKBACK_STATE,
)
from tests import brute_force
from tests.building import (
    assign_seq,
    bar,
    to_csv_text,
    make_df,
    generate_random_walk,
    stock,
)
from tests.comparing import in_order, rows_of

KEEP_30 = LoadSettings(run_date=date(2025, 2, 3))
KEEP_ALL = replace(KEEP_30, keep_latest=0)

MASTER_CSV = "ticker,company_name,sector,industry,exchange\nlst,Listed,Food,Bread,NYSE"
PRESETS_XML = '<all><stock ticker="PRE" sector="Tools"/><stock ticker="LST"/></all>'

# Each ticker has two windows, covering volumes 36 to 65 and 41 to 70.
SEVENTY_BARS = assign_seq(
    bar(ticker, n, volume=n + 1) for n in range(70) for ticker in "ABCDEFGH"
)


def collect_table_rows(warehouse):
    snapshot = warehouse.store.snapshot()
    return {name: rows_of(snapshot.read(name)) for name in snapshot.table_names()}


def test_load_from_csv_and_xml_files(spark, tmp_path):
    bars = [
        bar(ticker, n, volume=n) for n in range(70) for ticker in ("PRE", "LST", "STUB")
    ]
    (tmp_path / "bars").mkdir()
    # Append a synthetic malformed line that should be rejected.
    (tmp_path / "bars/1.csv").write_text(to_csv_text(bars[:198]) + "cut off\n")
    (tmp_path / "master.csv").write_text(MASTER_CSV)
    (tmp_path / "presets.xml").write_text(PRESETS_XML)
    input_paths = [
        str(tmp_path / name) for name in ("bars", "master.csv", "presets.xml")
    ]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), KEEP_30)

    assert warehouse.load_files(*input_paths) == LoadReport(
        rows_read=199,
        rows_rejected=1,
        minutes_added=66,
        stubs_added=1,
        windows_closed=3,
        facts_written=90,
        facts_removed=60,
        facts_stored=30,
        breaches={
            "no_nulls": 0,
            "timestamp_asc": 0,
            "high_gte_low": 0,
            "positive_volume": 3,
        },
    )
    assert rows_of(warehouse.table(DIM_STOCK), "stock_key", "ticker") == [
        (1, "PRE"),
        (2, "LST"),
        (3, "STUB"),
    ]
    assert rows_of(warehouse.table("rejected_lines")) == [
        (1, 200, "bad_shape", "cut off")
    ]

    tables_before = collect_table_rows(warehouse)
    assert warehouse.load_files(*input_paths) == LoadReport(facts_stored=30)
    assert collect_table_rows(warehouse) == tables_before

    (tmp_path / "bars/2.csv").write_text(to_csv_text(bars[198:]))
    assert (
        warehouse.load_files(
            input_paths[0], master=str(tmp_path / "absent")
        ).windows_closed
        == 3
    )
    assert rows_of(warehouse.cuboid("sector"), "sector", "row_count", "volume_sum") == [
        (sector, 60, 3120) for sector in ("Food", "Tools", "UNKNOWN")
    ]


def test_missing_bars_path_fails_load_before_any_write(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(FileNotFoundError):
        warehouse.load_files(str(tmp_path / "absent"))
    assert warehouse.store.snapshot().version == 0


def test_incremental_loads_continue_indicators_windows_and_keys(spark):
    settings = replace(
        KEEP_ALL,
        window=WindowGeometry(7, 3, 1, 4),
        indicators=IndicatorPeriods(4, 2, 9),
    )
    bars = assign_seq(
        sorted(
            generate_random_walk("A", 60) + generate_random_walk("B", 11),
            key=lambda row: row["ts"],
        )
    )
    warehouse = Warehouse(spark, settings=settings)
    for batch_index, batch in enumerate([bars[:4], bars[4:40], bars[40:]]):
        existing_files = (
            set(warehouse.table(FACTS).inputFiles()) if batch_index else set()
        )
        warehouse.load_bars(make_df(spark, batch), f"delivery {batch_index}")
        assert existing_files <= set(warehouse.table(FACTS).inputFiles())

    measures_by_seq = {
        row[0]: row
        for row in brute_force.compute_all_measures(bars, settings.indicators)
    }
    boundary_cols = ("is_window_first_bar", "is_window_last_bar")
    assert rows_of(
        warehouse.table(FACTS),
        "bar_key",
        "window_key",
        *boundary_cols,
        "seq",
        *schemas.MEASURES,
    ) == [
        (
            7 * (window_key - 1) + position,
            window_key,
            position == 1,
            position == len(window_bars),
            *measures_by_seq[row["seq"]],
        )
        for window_key, (_, _, window_bars) in enumerate(
            brute_force.compute_closed_windows(bars, settings.window), 1
        )
        for position, row in enumerate(window_bars, 1)
    ]
    assert warehouse.table(DIM_TIME).count() == 60
    assert warehouse.table(LOOKBACK_STATE).count() == 2 * 9
    assert warehouse.key_findings().isEmpty()
    assert warehouse.load_bars(make_df(spark, bars), "delivery 1") is None


def test_load_failure_after_aggregation_rolls_back(spark, monkeypatch):
    warehouse = Warehouse(spark, settings=KEEP_ALL)
    warehouse.load_bars(make_df(spark, SEVENTY_BARS[: 8 * 66]), "first")
    tables_before = collect_table_rows(warehouse)
    second_batch_df = make_df(spark, SEVENTY_BARS[8 * 66 :])

    def raise_connection_error(*args):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(load, "build_facts", raise_connection_error)
        warehouse.load_bars(second_batch_df, "second")
    assert collect_table_rows(warehouse) == tables_before

    Warehouse(spark, warehouse.store.folder, KEEP_ALL).load_bars(
        second_batch_df, "second"
    )
    assert rows_of(
        warehouse.cuboid("apex"), "row_count", "volume_sum", "volume_avg"
    ) == [(480, 8 * 3180, 53)]


@pytest.mark.parametrize("rows_for_limit", [100_000, 5])
def test_pruning_retains_latest_facts_across_tickers(
    spark, monkeypatch, rows_for_limit
):
    monkeypatch.setattr(facts, "_MAX_ROWS_FOR_LIMIT", rows_for_limit)
    warehouse = Warehouse(spark, settings=KEEP_ALL)
    warehouse.load_bars(make_df(spark, SEVENTY_BARS), "all")
    assert [
        warehouse.prune_facts(keep_latest) for keep_latest in (0, 500, 100, 30, 30)
    ] == [0, 0, 380, 70, 0]

    latest_seqs = {row["seq"] for row in SEVENTY_BARS[-30:]}
    assert {row.seq for row in warehouse.table(FACTS).collect()} == latest_seqs
    series_df = warehouse.series(build_single_request(spark, "apex", "volume_sum"))
    assert rows_of(series_df, "tick_no", "metric_value") == [
        (1, 6 * 67),
        (2, 8 * 68),
        (3, 8 * 69),
        (4, 8 * 70),
    ]
    assert warehouse.cuboid("apex").first().row_count == 480


@pytest.mark.parametrize(
    "geometry", [WindowGeometry(), WindowGeometry(2, 7, 0, 1)], ids=str
)
def test_pruning_during_load_matches_pruning_after_load(spark, geometry):
    bars = assign_seq(
        generate_random_walk("A", 400, step=timedelta(seconds=7))
        + generate_random_walk("B", 46)
    )
    pruned_during_load = Warehouse(
        spark, settings=replace(KEEP_30, window=geometry, keep_latest=41)
    )
    pruned_after_load = Warehouse(spark, settings=replace(KEEP_ALL, window=geometry))
    # The second batch contains bars for ticker A that are older than those already loaded.
    for warehouse in (pruned_during_load, pruned_after_load):
        warehouse.load_bars(make_df(spark, bars[203:400]), "first")
        warehouse.load_bars(make_df(spark, bars[:203] + bars[400:]), "second")
    pruned_after_load.prune_facts(41)
    assert collect_table_rows(pruned_during_load) == collect_table_rows(
        pruned_after_load
    )


def test_full_refresh_keeps_stock_and_time_dimensions_and_resets_other_tables(spark):
    bars_df = make_df(spark, SEVENTY_BARS)
    warehouse = Warehouse(spark, settings=KEEP_30)
    warehouse.load_bars(bars_df, "all")
    tables_before = collect_table_rows(warehouse)
    ingestion_ts = datetime(2025, 2, 3, 18)
    tumbling_settings = replace(
        KEEP_ALL,
        window=WindowGeometry(70, 70, 0, 1),
        maintain_cuboids=False,
        load_time=ingestion_ts,
    )
    tumbling_warehouse = Warehouse(spark, warehouse.store.folder, tumbling_settings)
    with pytest.raises(ValueError, match="was built with window"):
        tumbling_warehouse.load_bars(bars_df, "more")

    warehouse.empty_facts()
    non_empty_tables = {
        name: rows for name, rows in collect_table_rows(warehouse).items() if rows
    }
    assert non_empty_tables == {
        name: tables_before[name] for name in (DIM_STOCK, DIM_TIME)
    }
    tumbling_warehouse.load_bars(bars_df, "all")
    windows = rows_of(tumbling_warehouse.table(DIM_WINDOW), "window_id", "window_type")
    assert windows == [(n, "TUMBLING") for n in range(1, 9)]
    assert rows_of(tumbling_warehouse.table(FACTS), "bar_key", "ingestion_ts") == [
        (n, ingestion_ts) for n in range(1, 561)
    ]
    assert rows_of(tumbling_warehouse.table(DIM_STOCK)) == tables_before[DIM_STOCK]
    assert tumbling_warehouse.lattice().isEmpty()


def test_queries_on_persisted_warehouse(spark):
    warehouse = Warehouse(spark, settings=KEEP_ALL)
    stocks = [
        stock(4, "A", "O'Hara"),
        stock(7, "B", "O'Hara"),
        stock(9, "C", sector="Food"),
    ]
    warehouse.import_stocks(make_df(spark, stocks, schemas.STOCKS))
    warehouse.load_bars(make_df(spark, SEVENTY_BARS), "all")

    request_df = build_single_request(
        spark, "company_sector", "volume_sum", company_name=" O'Hara"
    )
    assert rows_of(warehouse.slices(request_df), "sector", "metric_value") == [
        ("Tools", 2 * 3180)
    ]
    assert (
        sum(row.metric_value for row in warehouse.series(request_df).collect())
        == 2 * 3180
    )
    options_df = warehouse.filter_options(request_df).filter("dimension = 'sector'")
    assert rows_of(options_df, "option_value") == [("Tools",)]

    count_sql = "SELECT request_id, requested_no, count_if(volume > :floor) AS busy FROM {facts} GROUP BY ALL"
    catalog = [
        CatalogQuery("now", count_sql, "window", {"floor": 0}),
        CatalogQuery("before", count_sql, "previous", {"floor": 0}),
        CatalogQuery("off", "not even SQL", enabled=False),
    ]
    requests_df = make_df(spark, [(1, "a", [1, 2, 3], None)], schemas.WINDOW_REQUESTS)
    results_df = warehouse.run_catalog(catalog, requests_df, {"floor": 60})
    assert rows_of(results_df, "query_name", "window_no", "value") == in_order(
        [("now", 1, 5.0), ("now", 2, 10.0), ("before", 2, 5.0)]
    )


def test_queries_on_pruned_windows_return_missing_fact_count(spark):
    warehouse = Warehouse(spark, settings=replace(KEEP_30, keep_latest=55))
    warehouse.load_bars(make_df(spark, SEVENTY_BARS[::8]), "all")
    volume_sql = (
        "SELECT request_id, {} sum(volume) AS volume FROM {{facts}} GROUP BY ALL"
    )
    catalog = [
        CatalogQuery("each", volume_sql.format("requested_no,")),
        CatalogQuery("both", volume_sql.format(""), "set"),
    ]
    results_df = warehouse.run_catalog(
        catalog, make_df(spark, [(1, "A", [1, 2], None)], schemas.WINDOW_REQUESTS)
    )
    assert rows_of(results_df, "query_name", "window_no", "measure", "value") == [
        ("both", None, "missing_facts", 5),
        ("each", 1, "missing_facts", 5),
        ("each", 2, "volume", 1665),
    ]


def test_stored_catalog_handles_window_id_requests_and_isolates_query_failures(spark):
    # IDs 1 to 8 are each ticker's first window, and 9 to 16 the second. One fact is pruned from window 1.
    warehouse = Warehouse(spark, settings=replace(KEEP_30, keep_latest=479))
    warehouse.load_bars(make_df(spark, SEVENTY_BARS), "all")
    volume_sql = """WITH own AS (SELECT * FROM requested_windows JOIN fact_stock_bar ON window_key = window_id)
        SELECT request_id, win_id, '{a:b}' AS label, sum(volume) AS measure FROM own
        WHERE volume > :floor GROUP BY ALL -- to the end"""
    floor_params = [
        {"name": None, "value": 1},
        {"name": "floor", "value": 63},
        {"name": "floor", "value": 0},
    ]
    catalog = [
        *(
            (n, "volume", scope, None, volume_sql, floor_params)
            for n, scope in enumerate(["window", "predecessor", "set", "day"])
        ),
        (4, "unbound", "window", True, volume_sql, [{"name": "FLOOR", "value": 1}]),
        (5, "harmful", "set", True, "DROP TABLE dim_stock", None),
        (6, None, "set", True, None, None),
        (
            7,
            "failing midway",
            "window",
            True,
            volume_sql.replace("sum(volume)", "1 / (sum(volume) - 129)"),
            floor_params,
        ),
        (8, "unbound and garbled", "set", True, "SELEC :what", floor_params),
        (9, "off", "set", False, volume_sql, floor_params),
    ]
    results_df = warehouse.run_stored_catalog(
        make_df(spark, catalog, schemas.QUERY_CATALOG),
        make_df(spark, [(10, " b", [2], None)] * 2, schemas.WINDOW_REQUESTS),
        make_df(
            spark, [(20, [2, 9, 9, None, 99]), (30, None)], schemas.WINDOW_ID_REQUESTS
        ),
    )
    expected_errors = [
        "bad_scope",
        "missing_parameter",
        *["bad_sql"] * 3,
        "missing_parameter",
    ]
    first_volume = 64 + 65
    second_volume = sum(range(64, 71))
    assert rows_of(
        results_df, "query_id", "request_id", "win_id", "int(measure)", "problem"
    ) == [
        *[
            (0, 10, 10, second_volume, None),
            (0, 20, 2, first_volume, None),
            (0, 20, 9, second_volume, None),
        ],
        *[
            (1, 10, 10, first_volume + second_volume, None),
            (1, 20, 2, None, "facts_pruned"),
            (1, 20, 9, first_volume + second_volume, None),
        ],
        *[
            (2, 10, None, second_volume, None),
            (2, 20, None, first_volume + second_volume, None),
        ],
        *((n, None, None, None, error) for n, error in enumerate(expected_errors, 3)),
    ]


def test_foreign_key_violations_prevent_commit(spark, monkeypatch):
    def build_facts_with_invalid_stock_keys(*args):
        return derive(facts.build_facts(*args), stock_key="stock_key + 1")

    monkeypatch.setattr(load, "build_facts", build_facts_with_invalid_stock_keys)
    warehouse = Warehouse(spark, settings=replace(KEEP_ALL, check_keys=True))
    with pytest.raises(ValueError, match="not sound.*stock_key"):
        warehouse.load_bars(make_df(spark, SEVENTY_BARS), "all")
    assert warehouse.store.snapshot().table_names() == []


def test_backfill_recomputes_windows_preserves_keys_and_allows_later_loads(spark):
    settings = replace(KEEP_ALL, window=WindowGeometry(7, 3, 1, 4), allow_backfill=True)
    hourly_bars = generate_random_walk("A", 90, step=timedelta(hours=1))
    bars = assign_seq(
        hourly_bars[:80]
        + generate_random_walk("B", 20)
        + generate_random_walk("NEW", 4)
        + hourly_bars[80:]
    )
    late_bars = [bars[60], bars[70], bars[100]]
    next_batch = bars[104:]
    warehouse = Warehouse(spark, settings=settings)
    warehouse.load_bars(
        make_df(spark, [row for row in bars[:104] if row not in late_bars]), "punctual"
    )
    keys_before = set(
        rows_of(warehouse.table(DIM_WINDOW), "window_key", "ticker", "window_no")
    )
    snapshot_before = warehouse.store.snapshot()

    report = warehouse.backfill(make_df(spark, late_bars))
    assert (
        report.bars_inserted,
        report.stubs_added,
        report.windows_added,
        report.facts_withdrawn,
    ) == (3, 1, 2, 42)
    assert keys_before < set(
        rows_of(warehouse.table(DIM_WINDOW), "window_key", "ticker", "window_no")
    )
    for table in (FACTS, DIM_WINDOW):
        [unaffected_partition] = [
            path for path in snapshot_before.folders(table) if "=2024-12-31/" in path
        ]
        assert unaffected_partition in warehouse.store.snapshot().folders(table)
    assert warehouse.backfill(make_df(spark, late_bars)) == BackfillReport()

    warehouse.load_bars(make_df(spark, next_batch), "upcoming")
    measures_by_seq = {row[0]: row for row in brute_force.compute_all_measures(bars)}
    windows = brute_force.compute_closed_windows(bars, settings.window)
    expected = [
        (ticker, window_no, *measures_by_seq[row["seq"]])
        for ticker, window_no, window_bars in windows
        for row in window_bars
    ]
    actual_df = warehouse.table(FACTS).join(warehouse.table(DIM_WINDOW), "window_key")
    assert rows_of(
        actual_df, "ticker", "window_no", "seq", *schemas.MEASURES
    ) == in_order(expected)
    apex_rows = rows_of(warehouse.cuboid("apex"), "row_count", "sma_sum")
    assert apex_rows == [(len(expected), sum(row[-3] for row in expected))]
    start_dates = [
        (ticker, window_no, window_bars[0]["ts"].date())
        for ticker, window_no, window_bars in windows
    ]
    assert rows_of(
        warehouse.table(DIM_WINDOW), "ticker", "window_no", "trade_date"
    ) == in_order(start_dates)
    assert warehouse.key_findings().isEmpty()


@pytest.mark.parametrize("keep_history", [False, True])
def test_apply_master_is_idempotent(spark, keep_history):
    warehouse = Warehouse(spark, settings=KEEP_30)
    warehouse.import_stocks(
        make_df(spark, [stock(4, "A"), stock(7, "B")], schemas.STOCKS)
    )
    master_df = make_df(
        spark,
        [(1, date(2025, 1, 2), " a "), (2, date(2025, 1, 2), "NA")],
        schemas.MASTER,
    )

    action_counts = warehouse.apply_master(master_df, keep_history)
    expected = (
        {"expired": 1, "inserted": 2} if keep_history else {"updated": 1, "inserted": 1}
    )
    assert {action: n for action, n in action_counts.items() if n} == {
        "kept": 1,
        **expected,
    }
    merged_tables = collect_table_rows(warehouse)
    warehouse.apply_master(master_df, keep_history)
    assert collect_table_rows(warehouse) == merged_tables


def test_single_request_rejects_unknown_cuboid(spark):
    with pytest.raises(ValueError, match="choose a cuboid"):
        build_single_request(spark, "exchange")
