"""Minute returns and cross-ticker analytics: sector indexes, breadth and betas."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barcube.functions.clock import minute_number, minute_start
from barcube.functions.columns import derive, summarize
from barcube.functions.exact import relative_change, to_ticks
from barcube.operators.indicators import build_indicator_series
from barcube.operators.joins import lookup
from barcube.operators.stocks import with_attributes
from barcube.operators.time_windows import build_minute_candles
from barcube.settings import IndicatorPeriods, RsiZones

# Differences between mean returns below this threshold are floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-14


def compute_minute_returns(bars: DataFrame, max_percent: int = 10) -> DataFrame:
    """Return `build_minute_candles` output with `minute_return`, the change from the previous minute's close.

    The return is null if either close is missing or non-positive, or if the move exceeds `max_percent`,
    which is treated as a bad price. The window processes one row per ticker and clock minute.
    """
    ticker_window = "OVER (PARTITION BY ticker ORDER BY minute_no)"
    candles = derive(
        derive(build_minute_candles(bars), close=to_ticks("close_price")),
        previous=f"IF(lag(minute_no) {ticker_window} = minute_no - 1, lag(close) {ticker_window}, NULL)",
    )
    is_valid = f"close > 0 AND 100 * abs(close - previous) <= {max_percent} * previous"
    return derive(
        candles,
        minute_return=f"IF({is_valid}, {relative_change('close', 'previous')}, NULL)",
    )


def minute_returns(bars: DataFrame) -> DataFrame:
    """Select `ticker`, `minute_no` and `minute_return` for minutes with a non-null return."""
    valid_returns = compute_minute_returns(bars).filter("minute_return IS NOT NULL")
    return valid_returns.selectExpr("ticker", "minute_no", "minute_return")


def compute_sector_index(
    bars: DataFrame, stocks: DataFrame, base: float = 100
) -> DataFrame:
    """Compound each sector's equal-weighted minute returns into an index level."""
    sector_returns = summarize(
        with_attributes(minute_returns(bars), stocks, "sector"),
        ["sector", "minute_no"],
        ticker_count="count(*)",
        growth="log1p(avg(minute_return))",
    )
    cumulative_window = (
        "OVER (PARTITION BY sector ORDER BY minute_no ROWS UNBOUNDED PRECEDING)"
    )
    return sector_returns.selectExpr(
        "sector",
        f"{minute_start('minute_no')} AS minute_ts",
        "ticker_count",
        f"{base} * exp(sum(growth) {cumulative_window}) AS index_level",
    )


def compute_sector_breadth(
    bars: DataFrame,
    stocks: DataFrame,
    periods: IndicatorPeriods = IndicatorPeriods(),
    zones: RsiZones = RsiZones(),
) -> DataFrame:
    """Count the tickers per sector and minute whose last bar advances, declines or is beyond an indicator threshold."""
    conditions = {
        "advancing": "bar_return > 0",
        "declining": "bar_return < 0",
        "above_sma": "close_price > sma_20",
        "above_vwap": "close_price > vwap",
        "overbought": f"rsi_14 > {zones.overbought}",
        "oversold": f"rsi_14 < {zones.oversold}",
    }
    group_keys = ["ticker", f"{minute_number('ts')} AS minute_no"]
    latest_flags = {
        name: f"max_by({condition}, bar_no)" for name, condition in conditions.items()
    }
    last_bars = build_indicator_series(bars, periods).per_series(
        lambda df: summarize(df, group_keys, **latest_flags)
    )
    counts = summarize(
        with_attributes(last_bars, stocks, "sector"),
        ["sector", "minute_no"],
        ticker_count="count(*)",
        **{name: f"count_if({name})" for name in conditions},
    )
    minute_ts = f"{minute_start('minute_no')} AS minute_ts"
    return counts.selectExpr("sector", minute_ts, "ticker_count", *conditions)


def with_market_return(returns: DataFrame) -> DataFrame:
    """Add `market_return`, the mean return of all other tickers in the same minute, or null if there are none."""
    minute_totals = summarize(
        returns, ["minute_no"], total="sum(minute_return)", tickers="count(*)"
    )
    leave_one_out_mean = "try_divide(total - minute_return, tickers - 1)"
    return derive(
        lookup(returns, minute_totals, ["minute_no"]), market_return=leave_one_out_mean
    ).drop("total", "tickers")


def compute_ticker_betas(bars: DataFrame, min_minutes: int = 30) -> DataFrame:
    """Compute each ticker's beta and correlation against the rest of the market."""
    paired_returns = with_market_return(minute_returns(bars)).filter(
        "market_return IS NOT NULL"
    )
    moments = summarize(
        paired_returns,
        ["ticker"],
        minute_count="count(*)",
        covariance="covar_pop(minute_return, market_return)",
        own_variance="IF(max(minute_return) > min(minute_return), var_pop(minute_return), NULL)",
        market_variance=f"IF(max(market_return) - min(market_return) > {_ROUNDING_TOLERANCE}, "
        "var_pop(market_return), NULL)",
    )
    return moments.filter(f"minute_count >= {min_minutes}").selectExpr(
        "ticker",
        "minute_count",
        "covariance / market_variance AS beta",
        "covariance / sqrt(own_variance * market_variance) AS correlation",
    )
