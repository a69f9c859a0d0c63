"""Trading signals and analytics: RSI zones, crossovers, volume spikes, risk metrics and forward returns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barcube.functions.clock import trade_date
from barcube.functions.columns import derive, explode_structs, struct_of, summarize
from barcube.functions.exact import relative_change, to_ticks
from barcube.operators.bars import (
    TIME_ORDER,
    build_ticker_series,
    filter_usable_bars,
    with_clean_tickers,
)
from barcube.operators.indicators import ema, rsi, rsi_zone, sma
from barcube.operators.series import RunningAggregate, Series, profile_series
from barcube.operators.stocks import with_attributes
from barcube.settings import IndicatorPeriods, RsiZones, WindowGeometry


def find_zone_episodes(
    bars: DataFrame, periods: int = IndicatorPeriods().rsi, zones: RsiZones = RsiZones()
) -> DataFrame:
    """Group each ticker's consecutive bars in the same RSI zone into episodes, numbered from 1."""
    series = _build_rsi_zone_series(bars, periods, zones)
    series = series.derive(opens=f"IF(zone = {series.lag('zone')}, 0, 1)")
    return summarize(
        series.derive(episode_no=RunningAggregate("sum", "opens")).rows(),
        ["ticker", "episode_no", "zone"],
        start_ts="min(ts)",
        end_ts="max(ts)",
        bar_count="count(*)",
        min_rsi="min(rsi)",
        max_rsi="max(rsi)",
    )


def detect_crossovers(
    bars: DataFrame, periods: IndicatorPeriods = IndicatorPeriods()
) -> DataFrame:
    """Return the bars where the EMA crosses the SMA, ignoring bars where the two are equal."""
    series = build_ticker_series(bars, lookback=periods.sma)
    series = series.compute(
        sma(series, "sma_20", periods.sma), ema(series, "ema_9", periods.ema)
    )
    series = series.derive(side="CASE WHEN ema_9 <> sma_20 THEN ema_9 > sma_20 END")
    with_previous_side = series.derive(
        earlier_side=RunningAggregate("last", "side", before=True)
    ).rows()
    return with_previous_side.filter("side <> earlier_side").selectExpr(
        "seq",
        "ticker",
        "ts",
        "IF(side, 'up', 'down') AS direction",
        "close_price",
        "ema_9",
        "sma_20",
    )


def detect_volume_spikes(
    bars: DataFrame, lookback: int = 30, factor: int = 5
) -> DataFrame:
    """Return the bars whose volume exceeds `factor` times the mean of the preceding `lookback` bars."""
    series = build_ticker_series(bars, lookback=lookback)
    series = series.compute(series.trailing_sum("with_own", "volume", lookback + 1))
    with_prior_volume = derive(
        series.rows().filter(f"bar_no > {lookback}"), earlier="with_own - volume"
    )
    spikes = with_prior_volume.filter(
        f"earlier > 0 AND volume * {lookback} > earlier * {factor}"
    )
    return spikes.selectExpr(
        "seq",
        "ticker",
        "ts",
        "volume",
        f"earlier / {lookback} AS baseline_volume",
        f"volume / (earlier / {lookback}) AS volume_ratio",
    )


def compute_daily_risk(bars: DataFrame) -> DataFrame:
    """Compute realized volatility, maximum drawdown and overnight gap per ticker and date.

    Bars without a positive close price are excluded.
    """
    keys = ["ticker", "trade_date"]
    dated_bars = derive(bars, trade_date=trade_date("ts"))
    valid_bars = derive(
        filter_usable_bars(dated_bars).filter("close_price > 0"),
        close=to_ticks("close_price"),
    )
    profile = profile_series(with_clean_tickers(dated_bars), keys)
    series = Series.of(valid_bars, keys, TIME_ORDER, lookback=1, profile=profile)
    series = series.derive(
        previous=series.lag("close"), peak=RunningAggregate("max", "close")
    )
    daily_stats = summarize(
        derive(
            series.rows(), change=f"coalesce({relative_change('close', 'previous')}, 0)"
        ),
        keys,
        bar_count="count(*)",
        realized_volatility="sqrt(sum(change * change))",
        max_drawdown="max((peak - close) / peak)",
        first_open=to_ticks("min_by(open_price, row_no)"),
        last_close="max_by(close, row_no)",
    )
    daily_stats = derive(
        daily_stats,
        earlier="lag(last_close) OVER (PARTITION BY ticker ORDER BY trade_date)",
    )
    gap_sql = f"{relative_change('first_open', 'earlier')} AS overnight_gap"
    return daily_stats.selectExpr(
        *keys, "bar_count", "realized_volatility", "max_drawdown", gap_sql
    )


def compute_forward_returns_by_zone(
    bars: DataFrame,
    stocks: DataFrame,
    horizon_minutes: int = 30,
    warmup: int = WindowGeometry().warmup,
    periods: int = IndicatorPeriods().rsi,
    zones: RsiZones = RsiZones(),
) -> DataFrame:
    """Compute forward returns per sector and RSI zone, to the first same-day bar at least `horizon_minutes` later.

    This is a sort-based as-of join. Each bar emits a quote event at its own timestamp and a probe event
    `horizon_minutes` later. In reverse time order, each probe matches the last quote seen.
    """
    zone_series = _build_rsi_zone_series(bars, periods, zones)
    event_structs = [
        struct_of(asks="false", moment="ts"),
        struct_of(asks="true", moment=f"ts + INTERVAL {horizon_minutes} MINUTES"),
    ]
    events = (
        zone_series.rows()
        .selectExpr("*", explode_structs(event_structs))
        .filter(f"bar_no > {warmup}")
    )
    events = events.selectExpr(
        "ticker",
        "TIMESTAMP_NTZ'1970-01-01' - moment AS backwards",
        "asks",
        "~seq AS latest_first",
        f"{trade_date('ts')} AS trade_date",
        "zone",
        "close_ticks",
    )
    event_series = Series.of(
        events,
        ["ticker"],
        ["backwards", "asks", "latest_first"],
        profile=zone_series.profile,
    )
    with_next_quote = event_series.derive(
        later_ticks=RunningAggregate("last", "IF(asks, NULL, close_ticks)"),
        later_date=RunningAggregate("last", "IF(asks, NULL, trade_date)"),
    ).rows()
    matched_probes = with_next_quote.filter(
        "asks AND later_date = trade_date AND close_ticks > 0 AND later_ticks > 0"
    )
    per_ticker = summarize(
        matched_probes,
        ["ticker", "zone"],
        bar_count="count(*)",
        up_count="count_if(later_ticks > close_ticks)",
        return_sum=f"sum({relative_change('later_ticks', 'close_ticks')})",
    )
    return summarize(
        with_attributes(per_ticker, stocks, "sector"),
        ["sector", "zone"],
        bar_count="sum(bar_count)",
        up_count="sum(up_count)",
        mean_forward_return="sum(return_sum) / sum(bar_count)",
    )


def _build_rsi_zone_series(bars: DataFrame, periods: int, zones: RsiZones) -> Series:
    """Build per-ticker series with `rsi` and `zone` columns and one extra bar of lookback."""
    series = build_ticker_series(bars, lookback=periods + 1)
    return series.compute(rsi(series, "rsi", periods)).derive(
        zone=rsi_zone("rsi", zones)
    )
