"""Edge-case tests for cuboids, rollups and dashboard series, with hand-computed expected values."""

from datetime import date, datetime, timedelta
from barcube.plans import dashboard
from tests.building import bar, stock
from tests.comparing import rows_of

NEW_YEAR = datetime(2025, 1, 1)


def make_bars_around_new_year(minutes_before, minutes_after):
    return [
        bar("A", NEW_YEAR + timedelta(minutes=n), volume=n + minutes_before + 1)
        for n in range(-minutes_before, minutes_after)
    ]


def test_series_counts_each_bar_once_per_window_and_ignores_filters_outside_cuboid(run):
    bars = [
        *(bar("A", n, volume=10) for n in range(70)),
        *(bar("B", n, volume=40) for n in range(65)),
    ]
    requests = [
        (1, "Sector", "VOLUME_SUM", None, "Nothing", None),
        (2, "sector", "volume_sum", "Nothing", " Tools ", None),
        (3, "sector", "volume_sum", None, "tools", None),
    ]
    series_df = run(
        dashboard.dashboard_series,
        bars,
        stored_stocks=[stock(1, "A")],
        dashboard_requests=requests,
    )
    assert rows_of(
        series_df.filter("tick_no IN (5, 6, 30, 31, 35, 36)"),
        "request_id",
        "tick_no",
        "metric_value",
    ) == [
        *[(1, 5, 25), (1, 6, 20), (1, 30, 20), (1, 31, 10), (1, 35, 10)],
        *[(2, 5, 10), (2, 6, 20), (2, 30, 20), (2, 31, 10), (2, 35, 10)],
    ]
