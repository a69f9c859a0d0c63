from collections import Counter
from datetime import datetime

import pytest

from barcube.operators import count_windows
from barcube.operators.bars import build_ticker_series
from barcube.operators.facts import get_retained_assignments
from barcube.operators.lattice import build_windowed_bars
from barcube.settings import WindowGeometry
from tests import brute_force
from tests.awkward_data import generate_edge_case_bars
from tests.building import assign_seq, make_df, generate_random_walk
from tests.comparing import in_order, rows_of

BARS = generate_edge_case_bars(seed=5)
GEOMETRIES = [
    pytest.param(WindowGeometry(), id="sliding"),
    pytest.param(WindowGeometry(30, 30, 0, 30), id="tumbling"),
    pytest.param(WindowGeometry(3, 7, 2, 3), id="hopping"),
    pytest.param(WindowGeometry(23, 4, 1, 8), id="short at first"),
    pytest.param(WindowGeometry(5, 2, 0, 6), id="never full"),
]
parametrize_geometry = pytest.mark.parametrize("geometry", GEOMETRIES)


@pytest.mark.parametrize(
    ("bars", "geometry", "windows", "facts"),
    [
        (64, WindowGeometry(), 0, 0),
        (65, WindowGeometry(), 1, 30),
        (74, WindowGeometry(), 2, 60),
        (390, WindowGeometry(), 66, 1980),
        (390, WindowGeometry(30, 5, 0, 30), 73, 2190),
        (390, WindowGeometry(30, 5, 0, 20), 75, 2235),
        (390, WindowGeometry(30, 30, 0, 30), 13, 390),
        (20, WindowGeometry(3, 5, 0, 3), 4, 12),
    ],
)
def test_expected_load_counts_match_known_values(spark, bars, geometry, windows, facts):
    counts = count_windows.compute_expected_load_counts(
        make_df(spark, assign_seq(generate_random_walk("A", bars))), geometry
    ).first()
    assert (counts.windows_closed, counts.facts_written) == (windows, facts)


@parametrize_geometry
@pytest.mark.usefixtures("either_way")
def test_window_dimension_matches_brute_force(spark, geometry):
    series_df = build_ticker_series(make_df(spark, BARS), lookback=geometry.size)
    window_dim_df, _ = count_windows.build_window_dimension(
        count_windows.with_window_bounds(series_df, geometry), geometry
    )
    columns = (
        "window_id",
        "ticker",
        "window_no",
        "window_start_ts",
        "window_end_ts",
        "bar_count",
    )
    assert rows_of(window_dim_df, *columns) == [
        (window_id, ticker, window_no, bars[0]["ts"], bars[-1]["ts"], len(bars))
        for window_id, (ticker, window_no, bars) in enumerate(
            brute_force.compute_closed_windows(BARS, geometry), 1
        )
    ]


@parametrize_geometry
def test_closed_form_counts_match_enumerated_windows(spark, geometry):
    windows = brute_force.compute_closed_windows(BARS, geometry)
    bars_df = make_df(spark, BARS)
    window_counts = Counter()
    fact_counts = Counter()
    first_close_times = {}
    for ticker, _, window_bars in windows:
        window_counts[ticker, window_bars[0]["ts"].date()] += 1
        fact_counts[ticker, window_bars[0]["ts"].date()] += len(window_bars)
        first_close_times.setdefault(ticker, window_bars[-1]["ts"])

    daily_counts_df = count_windows.count_windows_per_day(bars_df, geometry).filter(
        "window_count > 0"
    )
    assert rows_of(
        daily_counts_df, "ticker", "trade_date", "window_count", "fact_rows"
    ) == in_order(
        (*ticker_date, window_counts[ticker_date], fact_counts[ticker_date])
        for ticker_date in window_counts
    )
    windowed_seqs = {row["seq"] for _, _, window_bars in windows for row in window_bars}
    assert count_windows.compute_expected_load_counts(
        bars_df, geometry
    ).first().bars_in_windows == len(windowed_seqs)
    assert rows_of(count_windows.get_first_close_times(bars_df, geometry)) == in_order(
        first_close_times.items()
    )


@parametrize_geometry
def test_windows_closing_at_or_after_cutoff_are_flagged_as_new(spark, geometry):
    cutoff = datetime(2024, 12, 30, 11, 3)
    windowed_df = build_windowed_bars(make_df(spark, BARS), geometry, cut=cutoff)
    assert rows_of(
        windowed_df, "seq", "explode(sequence(first_window, last_window))", "is_new"
    ) == in_order(
        (row["seq"], window_no, window_bars[-1]["ts"] >= cutoff)
        for _, window_no, window_bars in brute_force.compute_closed_windows(
            BARS, geometry
        )
        for row in window_bars
    )


@parametrize_geometry
@pytest.mark.parametrize("keep", [1, 47])
def test_computes_retained_assignments_without_fact_table(spark, geometry, keep):
    bars = [row for row in BARS if row["ts"] and row["ts"] < datetime(2024, 12, 31, 16)]
    facts = [
        (row["ts"].replace(second=0), window_key, position, row["seq"], window_no)
        for window_key, (_, window_no, window_bars) in enumerate(
            brute_force.compute_closed_windows(bars, geometry)
        )
        for position, row in enumerate(window_bars)
    ]
    retained_df = get_retained_assignments(
        build_windowed_bars(make_df(spark, bars), geometry), geometry, keep
    )
    assert rows_of(retained_df, "seq", "window_no") == in_order(
        fact[3:] for fact in sorted(facts)[-keep:]
    )


def test_slide_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        WindowGeometry(slide=0)
