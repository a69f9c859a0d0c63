"""Tests for the physical plan properties that determine whether a job scales on a large cluster."""

import pytest

from barcube.operators.count_windows import get_first_close_times
from barcube.operators.joins import with_join_hint
from barcube.operators.series import ROWS_PER_TASK_SETTING
from barcube.plans import dimensions, market, models, windows
from barcube.settings import WindowGeometry
from barcube.sources.lines import read_lines
from tests.building import assign_seq, bar, make_df
from tests.comparing import assert_same_table, rows_of


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("warmup", "step"), [(60, "WindowGroupLimit"), (2000, "_block")]
)
def test_first_close_times_avoid_processing_hot_ticker_in_single_task(
    spark, set_conf, plan_of, warmup, step
):
    set_conf(ROWS_PER_TASK_SETTING, 200)
    bars = assign_seq(bar("A", minute) for minute in range(2100))
    close_times_df = get_first_close_times(
        make_df(spark, bars), WindowGeometry(warmup=warmup)
    )
    assert step in plan_of(close_times_df)
    assert rows_of(close_times_df) == [("A", bars[warmup + 4]["ts"])]


@pytest.mark.parametrize(
    ("width", "join"), [(20, "BroadcastHashJoin"), (2000, "SortMergeJoin")]
)
def test_join_hint_uses_uncompressed_size(spark, plan_of, width, join):
    names_df = spark.range(20_000).selectExpr(
        "id", f"array(struct(repeat('x', {width}) AS name)) AS names"
    )
    assert join in plan_of(spark.range(10).join(with_join_hint(names_df), "id"))


@pytest.mark.parametrize(
    "job",
    [
        dimensions.bars_with_stock_as_of,
        models.suggest_sectors,
        market.industry_peer_correlations,
    ],
)
def test_large_join_sides_fall_back_to_shuffle_with_same_result(
    spark, data_dir, plan_of, forbid_broadcasts, job
):
    expected = job(spark, data_dir).toArrow()
    forbid_broadcasts()
    shuffled_df = job(spark, data_dir)
    assert "Broadcast" not in plan_of(shuffled_df)
    assert_same_table(shuffled_df.toArrow(), expected)


def test_line_numbering_works_without_broadcasting_splits(
    spark, plan_of, forbid_broadcasts, tmp_path
):
    forbid_broadcasts()
    (tmp_path / "a.csv").write_text("one\ntwo")
    lines_df = read_lines(spark, str(tmp_path))
    assert "Broadcast" not in plan_of(lines_df)
    assert rows_of(lines_df) == [(1, 1, "one"), (1, 2, "two")]


def test_top_movers_apply_group_limit_before_shuffle(spark, data_dir, plan_of):
    assert (
        plan_of(market.top_movers_by_sector(spark, data_dir)).count("WindowGroupLimit")
        == 2
    )
