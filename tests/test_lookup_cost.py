"""Lookups shuffle only the matching rows, regardless of how many keys are requested."""

import pytest

from barcube import schemas
from barcube.operators import joins
from barcube.operators.window_queries import CatalogQuery
from barcube.settings import LoadSettings
from barcube.sources.scratch import materialize
from barcube.warehouse import Warehouse
from tests.building import assign_seq, make_df, generate_random_walk
from tests.comparing import rows_of, count_shuffled_rows


@pytest.fixture
def warehouse(spark, forbid_broadcasts, monkeypatch):
    """Load 20 tickers with 40 windows and 1,200 facts each, then disable broadcasts and key pushdown."""
    warehouse = Warehouse(
        spark, settings=LoadSettings(keep_latest=0, maintain_cuboids=False)
    )
    bars = assign_seq(
        row
        for ticker_no in range(20)
        for row in generate_random_walk(f"T{ticker_no:02d}", 260)
    )
    warehouse.load_bars(make_df(spark, bars), "all")
    forbid_broadcasts()
    monkeypatch.setattr(joins, "_MAX_PUSHED_KEYS", 0)
    return warehouse


@pytest.mark.parametrize(
    "listed",
    [[], [None], [-4097, -1, 0, 63, 63, 4096, None], [-(2**63), 0, 64, 2**63 - 1]],
)
def test_bitmap_filter_join_is_exact_for_narrow_and_wide_key_ranges(spark, listed):
    keys = [
        None,
        -(2**63),
        -4097,
        -64,
        -1,
        0,
        0,
        1,
        63,
        64,
        4095,
        4096,
        2**28,
        2**28 + 63,
        2**63 - 1,
    ]
    df = make_df(spark, enumerate(keys), "place bigint, key bigint")
    keys_df = make_df(spark, zip(listed), "key bigint")
    expected_matches = [
        (index, key)
        for index, key in enumerate(keys)
        if key is not None and key in listed
    ]
    assert (
        rows_of(joins.bitmap_filter_join(df, keys_df, "key", "semi"))
        == expected_matches
    )
    assert rows_of(joins.bitmap_filter_join(df, keys_df, "key", "anti")) == [
        row for row in enumerate(keys) if row not in expected_matches
    ]


def test_drill_through_shuffles_only_matching_facts(spark, warehouse):
    facts_df = warehouse.drill_through(
        make_df(
            spark,
            [{"request_id": 1, "company_name": "T03"}],
            schemas.DASHBOARD_REQUESTS,
        ),
        make_df(spark, [(1, [1, 800, 10**15]), (2, [800])], schemas.WINDOW_ID_REQUESTS),
        make_df(
            spark,
            [(1, "T05", [1, 40], None), (2, "T05", [40], 1)],
            schemas.WINDOW_REQUESTS,
        ),
    )
    assert count_shuffled_rows(facts_df, "bar_key") <= 3 * 1320
    assert rows_of(facts_df.groupBy("lookup", "request_count").count()) == [
        ("company", 1, 1200),
        *(
            (lookup, request_count, 30)
            for lookup in ("stock_window", "window")
            for request_count in (1, 2)
        ),
    ]


@pytest.fixture
def facts_shuffled_in(monkeypatch):
    """Return a function that patches a module to count shuffled rows with a `volume` column per scratch table."""

    def spy_on_materialize(module):
        counts = []

        def count_and_materialize(df):
            counts.append(count_shuffled_rows(df, "volume"))
            return materialize(df)

        monkeypatch.setattr(
            f"barcube.operators.{module}.materialize", count_and_materialize
        )
        return counts

    return spy_on_materialize


def test_stored_queries_shuffle_only_requested_facts_but_can_read_full_table(
    spark, warehouse, facts_shuffled_in
):
    requested_facts_sql = """SELECT request_id, win_id, '' AS label, count_if(volume > 0) AS measure
        FROM requested_windows JOIN fact_stock_bar ON window_key = window_id GROUP BY request_id, win_id"""
    all_facts_sql = "SELECT 0 AS request_id, 0 AS win_id, '' AS label, count(*) AS measure FROM fact_stock_bar"
    queries = [
        (1, "a", "predecessor", True, requested_facts_sql),
        (2, "b", "set", True, requested_facts_sql),
    ]
    threshold_key = "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold"
    shuffled_counts = facts_shuffled_in("stored_catalog")
    original_threshold = spark.conf.get(threshold_key)
    result_df = warehouse.run_stored_catalog(
        make_df(
            spark,
            [*queries, (3, "c", "set", True, all_facts_sql)],
            schemas.QUERY_CATALOG,
        ),
        make_df(spark, [], schemas.WINDOW_REQUESTS),
        make_df(spark, [(7, [1, 800])], schemas.WINDOW_ID_REQUESTS),
    )
    assert rows_of(result_df, "query_id", "win_id", "measure") == [
        (1, 1, 30),
        (1, 800, 60),
        (2, None, 60),
        (3, 0, 24000),
    ]
    assert len(shuffled_counts) == 3 and max(shuffled_counts) < 1000
    assert spark.conf.get(threshold_key) == original_threshold


def test_named_queries_shuffle_only_requested_facts(
    spark, warehouse, facts_shuffled_in
):
    shuffled_counts = facts_shuffled_in("window_queries")
    query = CatalogQuery(
        "facts",
        "SELECT request_id, count(*) AS fact_rows FROM {facts} GROUP BY request_id",
        "set",
    )
    result_df = warehouse.run_catalog(
        [query], make_df(spark, [(7, "T05", [1, 40], None)], schemas.WINDOW_REQUESTS)
    )
    assert rows_of(result_df, "request_id", "value") == [(7, 60)]
    assert 0 < sum(shuffled_counts) <= 3 * 60
