"""Clean the raw feed and build per-ticker series of usable bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barcube.functions.columns import derive
from barcube.functions.exact import relative_change, to_ticks
from barcube.functions.text import has_text, normalize_symbol
from barcube.operators.series import (
    SeriesSplitter,
    RunningAggregate,
    Series,
    profile_series,
)
from barcube.schemas import PRICES

TIME_ORDER = ("ts", "seq")
ARRIVAL_ORDER = ("seq",)
TAIL_COLUMNS = ("ticker", "bar_no", "bar_total", "ts", *PRICES, "volume")

# Predicate for bars that have every field required for loading. trade_count is optional.
IS_COMPLETE = "({})".format(
    " AND ".join(
        [
            *(f"{name} IS NOT NULL" for name in ("ts", *PRICES, "volume")),
            has_text("ticker"),
        ]
    )
)


def with_clean_tickers(df: DataFrame) -> DataFrame:
    """Trim and upper-case `ticker`, converting blank values to null."""
    return derive(df, ticker=normalize_symbol("ticker"))


def filter_usable_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with a timestamp, ticker, OHLC prices and volume. Duplicates and outliers are retained."""
    return with_clean_tickers(bars.filter(IS_COMPLETE))


def get_distinct_tickers(bars: DataFrame) -> DataFrame:
    """Return the feed's distinct normalized tickers, reading only the `ticker` column."""
    return (
        with_clean_tickers(bars.select("ticker"))
        .distinct()
        .filter("ticker IS NOT NULL")
    )


def build_ticker_series(
    bars: DataFrame,
    order_by: Sequence[str] = TIME_ORDER,
    lookback: int = 0,
    lookahead: int = 0,
    tails: DataFrame | None = None,
    weight: str = "0",
    divider: SeriesSplitter | None = None,
) -> Series:
    """Build each ticker's series of usable bars, sorted by `order_by`, with 1-based `bar_no` and `bar_total`.

    Also adds the indicator inputs `close_ticks`, `previous_ticks` and the unrounded return
    `change`, which is zero on the first bar and after a zero close. The last two use a lookback
    of one bar.

    `tails`, from `get_last_bars`, continues the series from previous batches. Its rows sort first
    regardless of timestamp, and only they have `earlier_total`, the ticker's bar count so far.
    `weight` is passed to `profile_series`, and `divider` to `Series.of`.
    """
    if tails is None:
        feed_df = derive(bars, earlier_total="bigint(NULL)")
    else:
        tails = tails.withColumnsRenamed(
            {"bar_no": "earlier_no", "bar_total": "earlier_total"}
        )
        feed_df = bars.unionByName(tails, allowMissingColumns=True)
        feed_df = derive(feed_df, _is_new="earlier_no IS NULL")
        order_by = ("_is_new", "earlier_no", *order_by)

    # Include incomplete bars in the counts so profiling doesn't have to read the other columns.
    profile = profile_series(with_clean_tickers(feed_df), ["ticker"], weight)
    usable_df = derive(filter_usable_bars(feed_df), close_ticks=to_ticks("close_price"))
    series = Series.of(
        usable_df, ["ticker"], order_by, lookback, lookahead, profile, divider
    )
    series = series.derive(
        previous_ticks=series.lag("close_ticks"),
        _first_no="1L" if tails is None else RunningAggregate("min", "earlier_no"),
    )
    return series.derive(
        bar_no="coalesce(_first_no, 1) - 1 + row_no",
        bar_total="coalesce(_first_no, 1) - 1 + row_total",
        change=f"coalesce({relative_change('close_ticks', 'previous_ticks')}, 0)",
    )


def is_among_last(count: int) -> str:
    return f"bar_no > bar_total - {count}"


def get_last_bars(
    numbered_df: DataFrame, count: int, columns: Sequence[str] = ()
) -> DataFrame:
    """Return each ticker's last `count` bars, with `columns` and those `build_ticker_series` needs to resume."""
    return numbered_df.filter(is_among_last(count)).selectExpr(
        *dict.fromkeys([*TAIL_COLUMNS, *columns])
    )


def with_latest_time(bars: DataFrame) -> DataFrame:
    """Return usable bars with `latest_ts`, the running maximum timestamp per ticker in arrival order."""
    series = build_ticker_series(bars, ARRIVAL_ORDER).derive(
        latest_ts=RunningAggregate("max", "ts")
    )
    return series.rows().selectExpr(*bars.columns, "latest_ts")
