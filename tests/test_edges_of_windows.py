"""Edge-case tests for count-based and time-based windows, with hand-computed expected values."""

from barcube.plans import windows
from barcube.streaming import windows as live
from tests.building import MARKET_OPEN, assign_seq, bar
from tests.comparing import rows_of

MINUTES_PER_DAY = 24 * 60
SECOND_IN_MINUTES = 1 / 60


def minutes_since_open_expr(column):
    return f"timestampdiff(MINUTE, TIMESTAMP_NTZ'{MARKET_OPEN}', {column})"


def make_numbered_bars(count, ticker="A"):
    """Build bars whose close price and volume equal their 1-based index."""
    return [bar(ticker, n, close=n, volume=n) for n in range(1, count + 1)]


def test_undersized_windows_leave_numbering_gaps_and_trailing_bars_close_no_window(run):
    specs = [(1, 4, 2, 0, 4), (2, 1, 3, 1, 1), (3, 4, 2, 0, 5), (4, 4, 2, 0, 4)]
    result_df = run(
        windows.configured_count_windows, make_numbered_bars(7), window_specs=specs
    )
    assert rows_of(
        result_df, "spec_id", "window_no", "low_price", "high_price", "volume_sum"
    ) == [
        *[(1, 2, 1, 4, 10), (1, 3, 3, 6, 18), (2, 1, 4, 4, 4), (2, 2, 7, 7, 7)],
        *[(4, 2, 1, 4, 10), (4, 3, 3, 6, 18)],
    ]


def test_request_deduplicates_windows_and_volume_threshold_is_inclusive(run):
    requests = [(1, " a", [1, 1, 2, 3, 0, None], 65)] * 2 + [
        (2, "A", [1], 66),
        (3, "A", [1], None),
        (4, "B", [1], 0),
    ]
    assert rows_of(
        run(
            windows.window_scoped_totals,
            make_numbered_bars(74),
            window_requests=requests,
        )
    ) == [
        (1, 2, 7, 65 + sum(range(65, 71)), 70, 65),
        (2, 1, 0, 0, None, None),
        (3, 1, 30, sum(range(36, 66)), 65, 36),
        (4, 0, 0, 0, None, None),
    ]


def test_change_is_null_for_first_window_and_after_zero_close(run):
    bars = make_numbered_bars(75)
    bars[69] = bar("A", 70, close=0, volume=70)
    result_df = run(windows.window_over_window_change, bars)
    assert rows_of(
        result_df, "window_no", "volume_sum", "volume_change", "close_change"
    ) == [
        (1, 1515, None, None),
        (2, 1665, 150, -1),
        (3, 1815, 150, None),
    ]


def test_resample_periods_align_to_midnight_and_are_end_exclusive(run):
    bars = [
        bar("A", 30 - SECOND_IN_MINUTES, 3),
        bar("A", 25, 1, trade_count=2),
        bar("A", 25, 2),
        bar("A", 30, 4),
    ]
    columns = (
        "size_min",
        minutes_since_open_expr("period_start"),
        "open_price",
        "close_price",
        "trade_count_sum",
    )
    assert rows_of(run(windows.resample_bars, bars), *columns) == [
        *[
            (5, 25, 1, 3, 2),
            (5, 30, 4, 4, None),
            (30, 0, 1, 3, 2),
            (30, 30, 4, 4, None),
        ],
        *[(60, -30, 1, 3, 2), (60, 30, 4, 4, None), (1440, -570, 1, 4, 2)],
    ]


def test_sessions_split_on_minute_boundaries_and_zero_volume_vwap_falls_back_to_close(
    run,
):
    minutes = [
        -SECOND_IN_MINUTES,
        0,
        380 - SECOND_IN_MINUTES,
        380,
        390 - SECOND_IN_MINUTES,
        390,
    ]
    bars = [
        bar("A", minute, close=n, high=n + 3, volume=n)
        for n, minute in enumerate(minutes)
    ]
    result_df = run(windows.trading_session_windows, bars)
    assert rows_of(
        result_df, "open_price", "trading_session", "bar_count", "double(session_vwap)"
    ) == [
        (0, "PRE", 1, 0),
        (1, "OPEN", 2, 2.6667),
        (3, "CLOSE", 2, 4.5714),
        (5, "AFTER", 1, 6),
    ]


def test_coverage_counts_gaps_at_market_open_and_close(run):
    minutes = {
        "ENDS": [0, 0.5, 389],
        "FULL": range(390),
        "INSIDE": [1, 2, 300],
        "OUTSIDE": [-1, 390],
    }
    result_df = run(
        windows.bar_coverage,
        [bar(ticker, n) for ticker in minutes for n in minutes[ticker]],
    )
    assert rows_of(result_df.drop("trade_date")) == [
        ("ENDS", 2, 388, 1, 388),
        ("FULL", 390, 0, 0, 0),
        ("INSIDE", 3, 387, 3, 297),
        ("OUTSIDE", 0, 390, 1, 390),
    ]


def test_forward_fills_only_regular_session_minutes_between_same_day_bars(run):
    bars = [
        bar("A", minute, close)
        for minute, close in [
            (-1, 9),
            (386.5, 2),
            (386, 1),
            (388, 3),
            (390, 9),
            (MINUTES_PER_DAY + 1, 4),
        ]
    ]
    result_df = run(windows.fill_missing_minutes, bars)
    assert rows_of(
        result_df,
        minutes_since_open_expr("minute_ts"),
        "close_price",
        "volume",
        "is_filled",
    ) == [
        (386, 2, 200, False),
        (387, 2, 0, True),
        (388, 3, 100, False),
        (MINUTES_PER_DAY + 1, 4, 100, False),
    ]


def test_sliding_window_requires_twenty_bars_and_is_end_exclusive(store, step):
    def read_windows():
        return rows_of(
            live.read_sliding_windows(store.snapshot()),
            minutes_since_open_expr("window_start_ts"),
            "close_avg",
        )

    bars = assign_seq(
        [*[bar("A", 0, 1)] * 19, bar("A", 30, 99), bar("A", 30 - SECOND_IN_MINUTES, 21)]
    )
    step(live.sliding_windows(), bars[:20])
    assert read_windows() == []
    step(live.sliding_windows(), bars[20:])
    assert read_windows() == [(0, 2)]
