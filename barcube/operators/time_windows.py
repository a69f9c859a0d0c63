"""Time-based windows: tumbling, sliding, trading sessions, bursts (session windows), and the minute grid.

Each first aggregates by ticker and short time bucket. This allows map-side partial aggregation and
bounds the row count by the number of buckets, even for heavily skewed tickers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from barcube.functions import clock
from barcube.functions.columns import derive, summarize
from barcube.functions.exact import to_ticks
from barcube.operators.bars import filter_usable_bars
from barcube.operators.indicators import vwap_sql
from barcube.settings import TradingHours

CANDLE_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "bar_count",
    "volume_sum",
)

# Aggregates for building candles from bars and for merging candles. Merging orders by `first_bar` and `last_bar`.
_CANDLE_AGGREGATES = {
    "open_price": "min_by(open_price, struct(ts, seq))",
    "high_price": "max(high_price)",
    "low_price": "min(low_price)",
    "close_price": "max_by(close_price, struct(ts, seq))",
    "bar_count": "count(*)",
    "volume_sum": "sum(volume)",
    "trade_count_sum": "sum(trade_count)",
    "close_sum": "CAST(sum(close_price) AS DECIMAL(38,4))",
    "first_bar": "min(struct(ts, seq))",
    "last_bar": "max(struct(ts, seq))",
}
_CANDLE_MERGE_AGGREGATES = {
    "open_price": "min_by(open_price, first_bar)",
    "high_price": "max(high_price)",
    "low_price": "min(low_price)",
    "close_price": "max_by(close_price, last_bar)",
    "bar_count": "sum(bar_count)",
    "volume_sum": "sum(volume_sum)",
    "trade_count_sum": "sum(trade_count_sum)",
    "close_sum": "sum(close_sum)",
    "first_bar": "min(first_bar)",
    "last_bar": "max(last_bar)",
}


def merge_candles(candles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge candles by `keys`, aggregating only the candle columns present in the input."""
    aggregates = {
        name: sql
        for name, sql in _CANDLE_MERGE_AGGREGATES.items()
        if name in candles.columns
    }
    return summarize(candles, keys, **aggregates)


def resample(bars: DataFrame, sizes: Sequence[int] = (5, 30, 60, 1440)) -> DataFrame:
    """Resample bars into candles for each of `sizes` (in minutes), aligned to midnight."""
    if any(size < 1 or clock.MINUTES_PER_DAY % size for size in sizes):
        raise ValueError(f"sizes must divide a day: {sizes}")
    # Panes don't overlap, so they can be ordered by start minute, which is cheaper than comparing bar structs.
    panes = derive(
        _aggregate_panes(bars, math.gcd(*sizes)),
        first_bar="start_no",
        last_bar="start_no",
    )
    panes_by_size = derive(
        panes, size_min=f"explode(array({', '.join(map(str, sizes))}))"
    )
    periods = derive(panes_by_size, start_no="start_no - start_no % size_min")
    return merge_candles(periods, ["size_min", "ticker", "start_no"]).selectExpr(
        "size_min",
        "ticker",
        f"{clock.minute_start('start_no')} AS period_start",
        *CANDLE_COLUMNS,
        "trade_count_sum",
    )


def aggregate_partial_windows(
    bars: DataFrame, size: int, slide: int, columns: Sequence[str]
) -> DataFrame:
    """Partially aggregate candle `columns` for windows of `size` minutes that start every `slide` minutes.

    A window may span several rows; combine them with `merge_candles`.
    """
    panes = _aggregate_panes(bars, math.gcd(size, slide))
    first_window = f"(start_no - {size}) DIV {slide} + 1"
    last_window = f"start_no DIV {slide}"
    partials = derive(
        panes.filter(f"{first_window} <= {last_window}"),
        step=f"explode(sequence({first_window}, {last_window}))",
    )
    return partials.selectExpr(
        "ticker",
        f"{clock.minute_start(f'step * {slide}')} AS window_start_ts",
        f"{clock.minute_start(f'step * {slide} + {size}')} AS window_end_ts",
        *columns,
    )


def aggregate_watermarked_windows(
    bars: DataFrame, size: int, slide: int, delay: int, columns: Sequence[str]
) -> DataFrame:
    """Aggregate a stream into complete windows, with a watermark delay of `delay` minutes.

    The window bounds match `aggregate_partial_windows`. A watermark requires an instant after 1970, so
    event time is derived from the wall-clock minute number, which works in any time zone.
    """
    events = derive(
        filter_usable_bars(bars),
        instant=f"timestamp_seconds(60 * {clock.minute_number('ts')})",
    )
    totals = summarize(
        events.withWatermark("instant", f"{delay} minutes"),
        ["ticker", f"window(instant, '{size} minutes', '{slide} minutes')"],
        **{name: _CANDLE_AGGREGATES[name] for name in columns},
    )
    start, end = (
        clock.minute_start(f"unix_seconds(window.{bound}) DIV 60")
        for bound in ("start", "end")
    )
    return totals.selectExpr(
        "ticker", f"{start} AS window_start_ts", f"{end} AS window_end_ts", *columns
    )


def aggregate_trading_sessions(
    bars: DataFrame, hours: TradingHours = TradingHours()
) -> DataFrame:
    """Compute a candle and VWAP per ticker, date and trading session."""
    keys = [
        "ticker",
        f"{clock.trade_date('ts')} AS trade_date",
        f"{clock.trading_session('ts', hours)} AS trading_session",
    ]
    turnover = f"{to_ticks('high_price + low_price + close_price')} * CAST(volume AS DECIMAL(19,0))"
    sessions = summarize(
        filter_usable_bars(bars),
        keys,
        **_CANDLE_AGGREGATES,
        turnover=f"sum({turnover})",
    )
    vwap = vwap_sql(
        "turnover", "CAST(volume_sum AS DECIMAL(19,0))", to_ticks("close_price")
    )
    return sessions.selectExpr(
        "ticker",
        "trade_date",
        "trading_session",
        "first_bar.ts AS window_start_ts",
        "last_bar.ts AS window_end_ts",
        *CANDLE_COLUMNS,
        f"{vwap} AS session_vwap",
    )


def build_partial_bursts(bars: DataFrame, gap: int) -> DataFrame:
    """Pre-aggregate bars into partial bursts, one per ticker and bucket of `gap` minutes.

    Bars in the same bucket are never more than `gap` minutes apart, so they belong to the same burst.
    """
    return summarize(
        filter_usable_bars(bars),
        ["ticker", f"{clock.minute_number('ts')} DIV {gap} AS period"],
        window_start_ts="min(ts)",
        window_end_ts="max(ts)",
        bar_count="count(*)",
        volume_sum="sum(volume)",
    ).drop("period")


def merge_bursts(bursts: DataFrame, gap: int) -> DataFrame:
    """Merge each ticker's bursts that overlap or are at most `gap` minutes apart."""
    window_spec = "PARTITION BY ticker ORDER BY window_start_ts, window_end_ts"
    preceding_spec = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    merge_cutoff = (
        f"max(window_end_ts) OVER ({preceding_spec}) + INTERVAL {gap} MINUTES"
    )
    flagged = derive(bursts, opens=f"IF(window_start_ts <= {merge_cutoff}, 0, 1)")
    numbered = derive(
        flagged, burst_no=f"sum(opens) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    )
    return summarize(
        numbered,
        ["ticker", "burst_no"],
        window_start_ts="min(window_start_ts)",
        window_end_ts="max(window_end_ts)",
        bar_count="sum(bar_count)",
        volume_sum="sum(volume_sum)",
    ).drop("burst_no")


def compute_minute_coverage(
    bars: DataFrame, hours: TradingHours = TradingHours()
) -> DataFrame:
    """Compute regular-session minute coverage and gap statistics per ticker and date."""
    session_minutes = clock.regular_minutes(hours)
    minute_offset = f"IF({clock.is_market_open('ts', hours)}, {clock.minute_of_day('ts', hours)}, NULL)"
    daily_coverage = summarize(
        filter_usable_bars(bars),
        ["ticker", f"{clock.trade_date('ts')} AS trade_date"],
        covered=f"sort_array(collect_set({minute_offset}))",
    )
    lower_bounds = "concat(array(-1), covered)"
    upper_bounds = f"concat(covered, array({session_minutes}))"
    gap_lengths = f"array_remove(zip_with({lower_bounds}, {upper_bounds}, (a, b) -> b - a - 1), 0)"
    return derive(daily_coverage, gaps=gap_lengths).selectExpr(
        "ticker",
        "trade_date",
        "size(covered) AS minutes_covered",
        f"{session_minutes} - size(covered) AS minutes_missing",
        "size(gaps) AS gap_count",
        "coalesce(array_max(gaps), 0) AS longest_gap",
    )


def forward_fill_minutes(
    bars: DataFrame, hours: TradingHours = TradingHours()
) -> DataFrame:
    """Return a row for every regular-session minute from a ticker's first to its last bar of each date.

    Minutes without bars are forward-filled with the previous close.
    """
    minute_candles = _aggregate_panes(bars.filter(clock.is_market_open("ts", hours)), 1)
    window_spec = (
        f"PARTITION BY ticker, start_no DIV {clock.MINUTES_PER_DAY} ORDER BY start_no"
    )
    fill_ranges = derive(
        minute_candles,
        until=f"coalesce(lead(start_no) OVER ({window_spec}) - 1, start_no)",
    )
    grid = derive(fill_ranges, minute_no="explode(sequence(start_no, until))")
    return derive(grid, is_filled="minute_no > start_no").selectExpr(
        "ticker",
        f"{clock.minute_start('minute_no')} AS minute_ts",
        "close_price",
        "IF(is_filled, 0, volume_sum) AS volume",
        "IF(is_filled, 0, bar_count) AS bar_count",
        "is_filled",
    )


def build_minute_candles(bars: DataFrame) -> DataFrame:
    """Build one candle for each ticker and `minute_no` that has bars."""
    return _aggregate_panes(bars, 1).withColumnRenamed("start_no", "minute_no")


def _aggregate_panes(bars: DataFrame, pane_minutes: int) -> DataFrame:
    start_no = (
        f"{clock.minute_number('ts')} DIV {pane_minutes} * {pane_minutes} AS start_no"
    )
    return summarize(
        filter_usable_bars(bars), ["ticker", start_no], **_CANDLE_AGGREGATES
    )
