"""A load makes no more passes over its bars than the indicators need."""

from datetime import datetime

from barcube.operators.bars import TIME_ORDER
from barcube.operators.calendar import build_time_dimension
from barcube.operators.count_windows import with_window_bounds
from barcube.settings import LoadSettings
from barcube.warehouse.load import attach_lookback
from tests.building import assign_seq, bar, make_df, generate_random_walk
from tests.comparing import rows_of


def test_window_bounds_reuse_indicator_window_operators(spark, store, capsys):
    bars = assign_seq(generate_random_walk("A", 70))
    settings = LoadSettings()
    series = attach_lookback(
        store.begin(), make_df(spark, bars), settings, TIME_ORDER
    ).series
    bounds_df = with_window_bounds(series, settings.window)
    closing_bars_df = bounds_df.filter("window_start_ts IS NOT NULL")
    assert rows_of(closing_bars_df, "bar_no", "window_start_ts") == [
        (65, bars[35]["ts"]),
        (70, bars[40]["ts"]),
    ]
    bounds_df.explain()
    assert capsys.readouterr().out.count("Window [") == 3


def test_time_dimension_truncates_to_minute_in_any_year(spark):
    minutes = [
        datetime(1600, 1, 1),
        datetime(1969, 12, 31, 23, 59),
        datetime(1970, 1, 1),
        datetime(2025, 3, 9, 2, 30),
    ]
    timestamps = [
        minute.replace(second=59, microsecond=999_999) for minute in minutes
    ] + minutes
    time_dim_df = build_time_dimension(
        make_df(spark, assign_seq(bar("A", ts) for ts in timestamps))
    )
    assert rows_of(time_dim_df, "time_key", "trade_time") == [
        (int(f"{ts:%Y%m%d%H%M}"), f"{ts:%T}") for ts in minutes
    ]
