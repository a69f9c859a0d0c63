"""Tests that building facts shuffles the bars only once and keeps task sizes bounded."""

from datetime import timedelta

import pytest

from barcube import schemas
from barcube.operators import count_windows, facts
from barcube.operators.indicators import build_indicator_series
from barcube.settings import WindowGeometry
from barcube.sources.scratch import materialize
from tests import brute_force
from tests.building import assign_seq, make_df, generate_random_walk, stock
from tests.comparing import rows_of, count_shuffled_rows

BARS = assign_seq(
    row
    for n in range(60)
    for row in generate_random_walk(f"T{n:02d}", 260, step=timedelta(minutes=5))
)


@pytest.fixture
def built(spark):
    geometry = WindowGeometry()
    bounds_df = count_windows.with_window_bounds(
        build_indicator_series(make_df(spark, BARS), lookback=geometry.size), geometry
    )
    windowed_df = materialize(bounds_df.filter(count_windows.IS_IN_A_WINDOW))
    stocks_df = make_df(
        spark, [stock(n, f"T{n:02d}") for n in range(60)], schemas.STOCKS
    )
    return lambda: facts.build_facts(
        windowed_df,
        count_windows.build_window_dimension(windowed_df, geometry).rows,
        stocks_df,
        geometry,
    )


def test_bars_are_shuffled_once_into_balanced_fact_partitions(built, monkeypatch):
    monkeypatch.setattr(facts, "_MAX_FACTS_PER_TASK", 18_000)
    facts_df = built().selectExpr(
        "window_key", "stock_key", "seq", "spark_partition_id() AS task", "trade_date"
    )
    assert count_shuffled_rows(facts_df, "seq") < len(BARS)

    facts_df = materialize(facts_df)
    windows = enumerate(
        sorted(
            brute_force.compute_closed_windows(BARS),
            key=lambda window: (window[1], window[0]),
        ),
        1,
    )
    expected = [
        (key, int(ticker[1:]), row["seq"])
        for key, (ticker, _, window_bars) in windows
        for row in window_bars
    ]
    assert rows_of(facts_df, "window_key", "stock_key", "seq") == expected
    partition_sizes = [size for _, size in rows_of(facts_df.groupBy("task").count())]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 27_000
    assert facts_df.select("task", "trade_date").distinct().count() <= 5


def test_clustering_reduces_storage_for_bars_repeated_across_windows(built, store):
    facts_df = (
        materialize(built()).coalesce(1).sortWithinPartitions("stock_key", "bar_key")
    )

    def write_tables(transaction):
        transaction.cluster("clustered", "stock_key", "window_key")
        return transaction.append("clustered", facts_df), transaction.append(
            "sorted", facts_df
        )

    assert store.apply(write_tables) == (72_000, 72_000)
    clustered_bytes, sorted_bytes = (
        store.files.usage(f"{store.folder}/{table}")[1]
        for table in ("clustered", "sorted")
    )
    assert clustered_bytes < 0.6 * sorted_bytes
