"""Brute-force reference implementations of indicators and windows, computed bar by bar with exact fractions."""

from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

from barcube.schemas import PRICES
from barcube.settings import IndicatorPeriods, WindowGeometry


def round_half_up(value, places):
    unscaled = int(abs(Fraction(value)) * 10**places + Fraction(1, 2))
    return Decimal(f"{-unscaled if value < 0 else unscaled}e-{places}")


def group_by_ticker(bars, order=("ts", "seq")):
    series = defaultdict(list)
    for row in bars:
        ticker = (row["ticker"] or "").strip().upper()
        if ticker and all(row[name] is not None for name in ("ts", *PRICES, "volume")):
            series[ticker].append({**row, "ticker": ticker})
    return {
        name: sorted(rows, key=lambda row: [row[c] for c in order])
        for name, rows in series.items()
    }


def compute_measures(series, periods=IndicatorPeriods()):
    """Yield `seq` and the seven measures for each bar of one ticker."""
    closes = [Fraction(row["close_price"]) for row in series]
    returns = [0] + [
        (curr - prev) / prev if prev else 0 for prev, curr in zip(closes, closes[1:])
    ]
    alpha = Fraction(2, periods.ema + 1)
    ema = closes[0]
    day_start = 0
    for n, row in enumerate(series):
        if row["ts"].date() != series[max(n - 1, 0)]["ts"].date():
            day_start = n
        intraday_bars = series[day_start : n + 1]
        volume = sum(b["volume"] for b in intraday_bars)
        turnover = sum(
            Fraction(b[name]) * b["volume"]
            for b in intraday_bars
            for name in PRICES[1:]
        )
        ema += alpha * (closes[n] - ema)
        recent_closes, recent_returns = (
            closes[: n + 1][-periods.sma :],
            returns[: n + 1][-periods.rsi :],
        )
        gain_sum = sum(r for r in recent_returns if r > 0)
        abs_return_sum = sum(map(abs, recent_returns))
        yield (
            row["seq"],
            round_half_up(returns[n], 6),
            row["high_price"] - row["low_price"],
            round_half_up(closes[n] * row["volume"], 2),
            round_half_up(turnover / (3 * volume) if volume > 0 else closes[n], 4),
            round_half_up(sum(recent_closes) / len(recent_closes), 4),
            round_half_up(ema, 4),
            round_half_up(
                100 if gain_sum == abs_return_sum else 100 * gain_sum / abs_return_sum,
                3,
            ),
        )


def compute_all_measures(bars, periods=IndicatorPeriods(), order=("ts", "seq")):
    all_series = group_by_ticker(bars, order).values()
    return sorted(
        row for series in all_series for row in compute_measures(series, periods)
    )


def windows(series, geometry=WindowGeometry()):
    """Return the bars in each closed window of one ticker, keyed by window number."""
    ends = range(geometry.warmup + geometry.slide, len(series) + 1, geometry.slide)
    bars_by_window = {
        window_no: series[:end][-geometry.size :]
        for window_no, end in enumerate(ends, 1)
    }
    return {
        window_no: bars
        for window_no, bars in bars_by_window.items()
        if len(bars) >= geometry.min_bars
    }


def compute_closed_windows(bars, geometry=WindowGeometry(), order=("ts", "seq")):
    """Return (ticker, window number, bars) for every closed window, in closing order."""
    closed_windows = [
        (ticker, window_no, window_bars)
        for ticker, series in group_by_ticker(bars, order).items()
        for window_no, window_bars in windows(series, geometry).items()
    ]
    return sorted(closed_windows, key=lambda window: (window[2][-1]["ts"], *window[:2]))
