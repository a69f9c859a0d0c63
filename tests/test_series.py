"""Row numbering, lookbacks and running aggregates, for series in a single task or split across tasks."""

import itertools
import random

import pytest

from barcube.functions.columns import summarize
from barcube.operators import series as series_module
from barcube.operators.joins import lookup
from barcube.operators.numbering import number_rows
from barcube.operators.series import (
    ROWS_PER_TASK_SETTING,
    RunningAggregate,
    Series,
    profile_series,
)
from tests.building import make_df
from tests.comparing import rows_of

SCHEMA = "key string, place bigint, value bigint"


@pytest.fixture
def values():
    rng = random.Random(1)
    return {
        "long": [rng.choice([None, rng.randint(-9, 99)]) for _ in range(403)],
        "mostly null": [None] * 70 + [5] + [None] * 130,
        "one block": list(range(51)),
        "short": [3, None, 1],
        "single": [7],
    }


def make_series_df(spark, values):
    rows = [
        (key, 3 * n, value)
        for key, series in values.items()
        for n, value in enumerate(series)
    ]
    random.Random(2).shuffle(rows)
    return make_df(spark, rows, SCHEMA)


def expected_rows(values):
    for key, series in sorted(values.items()):
        for n in range(len(series)):
            preceding_values = [v for v in series[:n] if v is not None]
            running_values = [v for v in series[: n + 1] if v is not None]
            yield (
                *(key, n + 1, len(series)),
                series[n - 4] if n >= 4 else None,
                series[n + 2] if n + 2 < len(series) else None,
                sum(v or 0 for v in series[: n + 1][-5:]),
                sum(running_values) if running_values else None,
                max(running_values, default=None),
                preceding_values[-1] if preceding_values else None,
                sum(v or 0 for v in series),
            )


def computed_rows(spark, values):
    series = Series.of(
        make_series_df(spark, values), ["key"], ["place"], lookback=4, lookahead=2
    )
    columns = {
        "back": series.lag("value", 4),
        "ahead": series.lead("value", 2),
        "total": RunningAggregate("sum", "value"),
        "peak": RunningAggregate("max", "value"),
        "previous": RunningAggregate("last", "value", before=True),
    }
    series = series.compute(
        [columns], series.trailing_sum("recent", "coalesce(value, 0)", 5)
    )
    result_df = series.overall("sum", everything="value").rows()
    output_cols = ("back", "ahead", "recent", "total", "peak", "previous", "everything")
    return rows_of(result_df, "key", "row_no", "row_total", *output_cols)


@pytest.mark.usefixtures("either_way")
def test_window_columns_match_reference_implementation(spark, values):
    assert computed_rows(spark, values) == list(expected_rows(values))


def test_long_series_keys_stay_in_dataframe_above_list_limit(
    spark, set_conf, monkeypatch, values
):
    set_conf(ROWS_PER_TASK_SETTING, 50)
    monkeypatch.setattr(series_module, "_MAX_LISTED_KEYS", 2)
    assert profile_series(make_series_df(spark, values), ["key"]).long_keys.count() == 3
    assert computed_rows(spark, values) == list(expected_rows(values))


def test_skewed_key_is_split_across_tasks(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf(ROWS_PER_TASK_SETTING, 1000)
    df = spark.range(90_000).selectExpr("IF(id % 3 = 0, -1, id % 500) AS key", "id")
    series = Series.of(df, ["key"], ["id"], lookback=1)
    series = (
        series.derive(before=series.lag("id"))
        .rows()
        .selectExpr("*", "spark_partition_id() AS task")
    )
    task_stats = summarize(
        series.filter("key = -1"), ["task"], follow="count_if(before = id - 3)"
    )
    counts_per_task = [row.follow for row in task_stats.collect()]
    assert sum(counts_per_task) == 29_999
    assert max(counts_per_task) < 10_000


def test_rows_are_numbered_without_gaps_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(1000).selectExpr("id * 7919 % 1000 AS value")
    numbered_df, count = number_rows(df, ["value"], "number", after=40)
    assert count == 1000
    assert rows_of(numbered_df) == list(zip(range(1000), itertools.count(41)))


def test_lookup_uses_skew_join_when_too_large_to_broadcast(spark, set_conf, capsys):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(0, 50_000, numPartitions=8)
    df = df.selectExpr("IF(id % 20 = 0, id, 0) AS key", "hash(id) AS v")
    lookup_df = summarize(spark.range(2000), ["id DIV 2 AS key"], name="max(id)")
    totals = summarize(
        lookup(df, lookup_df, ["key"]), ["key"], name="max(name)", v="sum(v)"
    )
    assert len(totals.collect()) == 2500
    totals.explain()
    assert "skew=true" in capsys.readouterr().out
