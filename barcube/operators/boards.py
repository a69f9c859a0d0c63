"""Trading desk reports: latest quotes, daily top movers and intraday volume distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barcube.functions.clock import minute_of_day, trade_date
from barcube.functions.columns import derive, summarize
from barcube.functions.exact import rounded_change, to_ticks
from barcube.operators.bars import filter_usable_bars
from barcube.operators.indicators import compute_bar_measures
from barcube.operators.series import RunningAggregate, Series
from barcube.operators.stocks import with_attributes_skew_safe, with_attributes
from barcube.settings import IndicatorPeriods, TradingHours
from barcube.sources.scratch import materialize


def build_quote_board(
    bars: DataFrame, stocks: DataFrame, periods: IndicatorPeriods = IndicatorPeriods()
) -> DataFrame:
    """Return each ticker's latest bar by timestamp, with its indicators, company name and sector."""
    latest_df = compute_bar_measures(bars, periods).filter("bar_no = bar_total")
    return with_attributes(latest_df, stocks, "company_name", "sector").selectExpr(
        "ticker",
        "company_name",
        "sector",
        "bar_total AS bar_count",
        "seq",
        "ts",
        "close_price",
        "vwap",
        "sma_20",
        "ema_9",
        "rsi_14",
    )


def rank_top_movers(bars: DataFrame, stocks: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank the `top_n` gainers and losers per date and sector by return since each ticker's previous close."""
    closes_df = summarize(
        filter_usable_bars(bars),
        ["ticker", f"{trade_date('ts')} AS trade_date"],
        close_price="max_by(close_price, struct(ts, seq))",
    )
    lagged_df = derive(
        closes_df,
        earlier="lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date)",
    )
    day_return_sql = rounded_change(to_ticks("close_price"), to_ticks("earlier"))
    returns_df = derive(
        lagged_df.filter("earlier > 0"), day_return=day_return_sql
    ).filter("day_return <> 0")
    movers_df = derive(
        with_attributes(returns_df, stocks, "sector"),
        side="IF(day_return > 0, 'gainer', 'loser')",
    )
    rank_window = (
        "PARTITION BY trade_date, sector, side ORDER BY abs(day_return) DESC, ticker"
    )
    ranked_df = derive(movers_df, rank_no=f"row_number() OVER ({rank_window})").filter(
        f"rank_no <= {top_n}"
    )
    return ranked_df.selectExpr(
        "trade_date", "sector", "side", "rank_no", "ticker", "close_price", "day_return"
    )


def aggregate_volume_by_minute(
    bars: DataFrame, stocks: DataFrame, hours: TradingHours = TradingHours()
) -> DataFrame:
    """Aggregate positive volume by sector and minute of day, with exact medians.

    Medians come from cumulative counts over distinct volumes, so no group is held in memory.
    """
    group_keys = ["sector", "minute_of_day"]
    traded_df = derive(
        filter_usable_bars(bars).filter("volume > 0"),
        minute_of_day=minute_of_day("ts", hours),
    )
    counts_df = summarize(
        with_attributes_skew_safe(traded_df, stocks, "sector"),
        [*group_keys, "volume"],
        bars="count(*)",
    )
    series = Series.of(materialize(counts_df), group_keys, ["volume"])
    cumulative_df = (
        series.derive(bars_so_far=RunningAggregate("sum", "bars"))
        .overall("sum", all_bars="bars")
        .rows()
    )
    lower_median_sql = "min(volume) FILTER (WHERE 2 * bars_so_far >= all_bars)"
    upper_median_sql = "min(volume) FILTER (WHERE 2 * bars_so_far > all_bars)"
    minutes_df = summarize(
        cumulative_df,
        group_keys,
        bar_count="sum(bars)",
        volume_sum="sum(volume * bars)",
        median_volume=f"(double({lower_median_sql}) + {upper_median_sql}) / 2",
    )
    sector_total_sql = "sum(volume_sum) OVER (PARTITION BY sector)"
    return derive(
        minutes_df,
        volume_share=f"volume_sum / {sector_total_sql}",
        cumulative_share=f"sum(volume_sum) OVER (PARTITION BY sector ORDER BY minute_of_day) / {sector_total_sql}",
    )
