"""Count-based sliding windows: a ticker's last `size` bars, emitted every `slide` bars.

Windows overlap, so a bar belongs to several. Its bar number alone determines which ones, as the range
`first_window` to `last_window`. Bars with such a range are called assigned bars. Aggregations use the
range, so they never need to explode a bar into one row per window.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from barcube.functions.clock import minute_number, timestamp_literal, trade_date
from barcube.functions.columns import derive, summarize
from barcube.functions.exact import relative_change, to_ticks
from barcube.functions.text import normalize_symbol
from barcube.operators.bars import IS_COMPLETE, build_ticker_series, filter_usable_bars
from barcube.operators.numbering import NumberedRows, number_rows
from barcube.operators.series import Passes, Series
from barcube.settings import WindowGeometry

CLOSING_ORDER = ("ts", "ticker", "bar_no")

IS_IN_A_WINDOW = "first_window <= last_window"
WINDOW_COUNT_PER_BAR = "(last_window - first_window + 1)"

# Declared number of windows per ticker for a full regular trading day.
DECLARED_WINDOWS_PER_DAY = 73

# Aggregation type -> (partial aggregate over bars, final aggregate over the partial results).
_AGGREGATES = {
    "sum": ("sum({})", "sum({})"),
    "min": ("min({})", "min({})"),
    "max": ("max({})", "max({})"),
    "first": ("min_by({}, bar_no)", "min_by({}, bar_no)"),
    "last": ("max_by({}, bar_no)", "max_by({}, bar_no)"),
    "sorted": ("collect_list({})", "sort_array(flatten(collect_list({})))"),
}


def closing_bar_no_sql(window_no: str, geometry: WindowGeometry) -> str:
    return f"({geometry.warmup} + ({window_no}) * {geometry.slide}L)"


def next_window_no_sql(bar_no: str, geometry: WindowGeometry) -> str:
    """Return SQL for the number of the first window that closes at or after a bar."""
    window_no = (
        f"({bar_no} - {geometry.warmup} + {geometry.slide - 1}) DIV {geometry.slide}"
    )
    return f"greatest({window_no}, {geometry.first_window})"


def latest_window_no_sql(bar_no: str, geometry: WindowGeometry) -> str:
    """Return SQL for the last window number closed at or before a bar, or `geometry.first_window - 1` if none."""
    window_no = (
        f"({bar_no} - {geometry.warmup}) DIV {geometry.slide}"
        if geometry.ever_closes
        else "0"
    )
    return f"greatest({window_no}, {geometry.first_window - 1}L)"


def window_range_exprs(geometry: WindowGeometry) -> dict[str, str]:
    """Return SQL expressions for the range of closed windows containing a `build_ticker_series` bar.

    Windows closed by earlier batches are excluded.
    """
    min_closing_bar = "greatest(bar_no, earlier_total + 1)"
    max_closing_bar = f"least(bar_no + {geometry.size - 1}, bar_total)"
    return {
        "first_window": next_window_no_sql(min_closing_bar, geometry),
        "last_window": latest_window_no_sql(max_closing_bar, geometry),
    }


def assign_windows(numbered_bars: DataFrame, geometry: WindowGeometry) -> DataFrame:
    """Add the window range to `build_ticker_series` bars, dropping bars outside every closed window."""
    return derive(numbered_bars, **window_range_exprs(geometry)).filter(IS_IN_A_WINDOW)


def assign_windows_by_cutoff(
    series: Series, geometry: WindowGeometry, cutoff: date | datetime
) -> DataFrame:
    """Apply `assign_windows` and split each bar's window range into separate rows at `cutoff`.

    `is_new` marks the row for windows that close at or after the cutoff. The series must be in time
    order and have a lookahead of the window size.
    """
    count_before_cutoff = series.leading(
        f"count_if(ts < {timestamp_literal(cutoff)})", geometry.size
    )
    assigned_bars = derive(
        assign_windows(series.derive(_old_ahead=count_before_cutoff).rows(), geometry),
        _last_old=latest_window_no_sql("bar_no + _old_ahead - 1", geometry),
        is_new="explode(array(false, true))",
    )
    return derive(
        assigned_bars,
        first_window="IF(is_new, greatest(first_window, _last_old + 1), first_window)",
        last_window="IF(is_new, last_window, _last_old)",
    ).filter(IS_IN_A_WINDOW)


def closes_window(geometry: WindowGeometry) -> str:
    """Return a SQL predicate for bars that close their `first_window`. Requires the `window_range_exprs` columns."""
    return f"({IS_IN_A_WINDOW} AND bar_no = {closing_bar_no_sql('first_window', geometry)})"


def get_closing_bars(numbered_bars: DataFrame, geometry: WindowGeometry) -> DataFrame:
    """Return the `build_ticker_series` bars that close a window, with that window's `window_no`."""
    closing_bars = derive(numbered_bars, **window_range_exprs(geometry)).filter(
        closes_window(geometry)
    )
    return closing_bars.withColumnRenamed("first_window", "window_no").drop(
        "last_window"
    )


def window_starts(series: Series, geometry: WindowGeometry) -> Passes:
    """Return the lookback pass for `with_window_bounds`. Compute it with other expressions to avoid an extra pass."""
    if geometry.first_closing_bar >= geometry.size:
        return [{"_window_start": series.lag("ts", geometry.size - 1)}]
    return [{"_window_start": series.trailing("first(ts)", geometry.size)}]


def with_window_bounds(series: Series, geometry: WindowGeometry) -> DataFrame:
    """Add the `window_range_exprs` columns to all bars, and set `window_start_ts` on bars that close a window.

    The series must have a lookback of the window size.
    """
    if "_window_start" not in series.whole.columns:
        series = series.compute(window_starts(series, geometry))
    bars_with_ranges = (
        series.derive(**window_range_exprs(geometry))
        .rows()
        .withColumnRenamed("_window_start", "window_start_ts")
    )
    return derive(
        bars_with_ranges,
        window_start_ts=f"IF({closes_window(geometry)}, window_start_ts, NULL)",
    )


def summarize_windows(
    assigned_bars: DataFrame,
    keys: Sequence[str] = ("ticker",),
    **measures: tuple[str, str],
) -> DataFrame:
    """Aggregate bars to one row per window, with its bounds, `bar_count` and `measures`.

    Each measure is an (aggregation type, SQL expression) pair. The types are 'sum', 'min', 'max', 'first',
    'last' and 'sorted'. Bars that share the same windows are pre-aggregated into panes, and only those
    partial results are exploded per window.
    """
    measures = {
        "window_start_ts": ("first", "ts"),
        "window_end_ts": ("last", "ts"),
        "bar_count": ("sum", "1"),
        **measures,
    }
    panes = summarize(
        assigned_bars,
        [*keys, "first_window", "last_window"],
        **{
            name: _AGGREGATES[agg_type][0].format(expr)
            for name, (agg_type, expr) in measures.items()
        },
        bar_no="min(bar_no)",
    )
    return summarize(
        derive(panes, window_no="explode(sequence(first_window, last_window))"),
        [*keys, "window_no"],
        **{
            name: _AGGREGATES[agg_type][1].format(name)
            for name, (agg_type, _) in measures.items()
        },
    )


def explode_window_join_keys(windows: DataFrame, geometry: WindowGeometry) -> DataFrame:
    """Explode each row with a `window_no` into one row per `first_window` that the window's bars can have.

    Together with the ticker, this is a join key for bars. Each key covers only the bars between two
    window closes, so even the busiest ticker causes no skew.
    """
    overlap = (geometry.size - 1) // geometry.slide
    min_first_window = f"greatest(window_no - {overlap}, {geometry.first_window})"
    valid_windows = windows.filter(f"window_no >= {geometry.first_window}")
    return derive(
        valid_windows, first_window=f"explode(sequence({min_first_window}, window_no))"
    )


def build_window_dimension(
    bars_with_bounds: DataFrame,
    geometry: WindowGeometry,
    id_offset: int = 0,
    order_by: Sequence[str] = CLOSING_ORDER,
) -> NumberedRows:
    """Build the window dimension from the output of `with_window_bounds`.

    `window_id` is sequential across all tickers and starts after `id_offset`, with closing bars sorted by `order_by`.
    """
    closing_bars = bars_with_bounds.filter("window_start_ts IS NOT NULL").selectExpr(
        *dict.fromkeys(
            ["ticker", "first_window AS window_no", "window_start_ts", "ts", *order_by]
        )
    )
    windows, count = number_rows(closing_bars, order_by, "window_id", id_offset)
    return NumberedRows(build_window_rows(windows, geometry), count)


def build_window_rows(closing_bars: DataFrame, geometry: WindowGeometry) -> DataFrame:
    """Build window dimension rows from closing bars that have a `window_id` and a `window_no`."""
    return closing_bars.selectExpr(
        "window_id",
        "ticker",
        "window_no",
        "window_start_ts",
        "ts AS window_end_ts",
        f"smallint({geometry.size}) AS window_size_min",
        f"smallint({geometry.slide}) AS slide_size_min",
        f"'{geometry.kind}' AS window_type",
        f"smallint(least({closing_bar_no_sql('window_no', geometry)}, {geometry.size})) AS bar_count",
        f"{trade_date('window_start_ts')} AS trade_date",
    )


def get_first_close_times(
    bars: DataFrame, geometry: WindowGeometry = WindowGeometry()
) -> DataFrame:
    """Return the first window's close time, `closed_at`, for every `ticker` that closes a window.

    Spark's window group limit keeps only each task's earliest bars per ticker before the shuffle, up to a
    configured rank threshold. For longer warm-ups, hot tickers are split instead.
    """
    rank_threshold = bars.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if geometry.first_closing_bar <= int(rank_threshold):
        ranked = derive(
            filter_usable_bars(bars),
            bar_no="row_number() OVER (PARTITION BY ticker ORDER BY ts)",
        )
    else:
        ranked = build_ticker_series(bars).rows()
    is_first_closing_bar = (
        f"bar_no = {geometry.first_closing_bar} AND {geometry.ever_closes}"
    )
    return ranked.filter(is_first_closing_bar).selectExpr("ticker", "ts AS closed_at")


def compute_window_changes(
    bars: DataFrame, geometry: WindowGeometry = WindowGeometry()
) -> DataFrame:
    """Compute each window's volume and closing price, and their change from the previous window."""
    series = build_ticker_series(bars, lookback=geometry.size + geometry.slide)
    series = series.compute(series.trailing_sum("volume_sum", "volume", geometry.size))
    series = series.derive(
        earlier_volume=series.lag("volume_sum", geometry.slide),
        earlier_close=series.lag("close_price", geometry.slide),
    )
    has_predecessor = f"window_no > {geometry.first_window}"
    close_change = relative_change(to_ticks("close_price"), to_ticks("earlier_close"))
    return get_closing_bars(series.rows(), geometry).selectExpr(
        "ticker",
        "window_no",
        "ts AS window_end_ts",
        "close_price",
        "volume_sum",
        f"IF({has_predecessor}, volume_sum - earlier_volume, NULL) AS volume_change",
        f"IF({has_predecessor}, {close_change}, NULL) AS close_change",
    )


def count_windows_per_day(
    bars: DataFrame,
    geometry: WindowGeometry = WindowGeometry(),
    declared_count: int = DECLARED_WINDOWS_PER_DAY,
) -> DataFrame:
    """Count windows per ticker and start date, using only daily bar counts."""
    daily_counts = summarize(
        filter_usable_bars(bars),
        ["ticker", f"{trade_date('ts')} AS trade_date"],
        bar_count="count(*)",
    )
    window_spec = "PARTITION BY ticker ORDER BY trade_date"
    # A window has started by the end of a day if it closes fewer than `size` bars after the day's last bar.
    daily_counts = derive(
        daily_counts,
        reach=f"least(sum(bar_count) OVER ({window_spec}) + {geometry.size - 1}, "
        "sum(bar_count) OVER (PARTITION BY ticker))",
    )
    daily_counts = derive(
        daily_counts,
        windows=_window_count_sql("reach", geometry),
        facts=_fact_count_sql("reach", geometry),
    )
    daily_counts = daily_counts.selectExpr(
        "ticker",
        "trade_date",
        "bar_count",
        f"windows - lag(windows, 1, 0) OVER ({window_spec}) AS window_count",
        f"facts - lag(facts, 1, 0) OVER ({window_spec}) AS fact_rows",
    )
    return derive(daily_counts, window_difference=f"window_count - {declared_count}")


def compute_expected_load_counts(
    bars: DataFrame, geometry: WindowGeometry = WindowGeometry(), keep_latest: int = 30
) -> DataFrame:
    """Return one row with the counts expected from loading `bars`, without running the load."""
    valid_ticker_expr = (
        f"IF({IS_COMPLETE}, {normalize_symbol('ticker')}, NULL) AS ticker"
    )
    ticker_counts = summarize(bars, [valid_ticker_expr], rows_read="count(*)")
    ticker_counts = derive(ticker_counts, used="IF(ticker IS NULL, 0, rows_read)")
    ticker_counts = derive(
        ticker_counts,
        windows=_window_count_sql("used", geometry),
        facts=_fact_count_sql("used", geometry),
    )
    first_window_bars, new_bars_per_window = (
        min(geometry.size, n) for n in (geometry.first_closing_bar, geometry.slide)
    )
    ticker_counts = derive(
        ticker_counts,
        held=f"IF(windows = 0, 0, {first_window_bars} + (windows - 1) * {new_bars_per_window})",
    )
    minutes = bars.selectExpr(f"{minute_number('ts')} AS minute_no").distinct()

    def sum_or_zero(expr: str) -> str:
        return f"coalesce(sum({expr}), 0)"

    fact_count = sum_or_zero("facts")
    return summarize(
        ticker_counts.unionByName(minutes, allowMissingColumns=True),
        [],
        rows_read=sum_or_zero("rows_read"),
        rows_rejected=sum_or_zero("rows_read - used"),
        tickers="count(ticker)",
        time_rows="count(minute_no)",
        windows_closed=sum_or_zero("windows"),
        facts_written=fact_count,
        facts_stored=(
            f"least({fact_count}, {keep_latest})" if keep_latest > 0 else fact_count
        ),
        bars_in_windows=sum_or_zero("held"),
        bars_outside_windows=sum_or_zero("used - held"),
    )


def _window_count_sql(bars: str, geometry: WindowGeometry) -> str:
    """Return SQL for a ticker's number of closed windows, given its bar count."""
    return f"({latest_window_no_sql(bars, geometry)} - {geometry.first_window - 1})"


def _fact_count_sql(bars: str, geometry: WindowGeometry) -> str:
    """Return SQL for the total size of a ticker's closed windows, given its bar count.

    The first few windows may be partial, each missing `slide` fewer bars than the previous one.
    """
    window_count = _window_count_sql(bars, geometry)
    first_shortfall = max(geometry.size - geometry.first_closing_bar, 0)
    partial_count = f"least({window_count}, {-(-first_shortfall // geometry.slide)})"
    shortfall = f"{partial_count} * {first_shortfall} - {partial_count} * ({partial_count} - 1) DIV 2 * {geometry.slide}"
    return f"({window_count} * {geometry.size} - ({shortfall}))"
