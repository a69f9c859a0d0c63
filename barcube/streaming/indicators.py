"""Streaming indicators and alerts. Each ticker's most recent bars are kept as state between batches."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame

from barcube.operators import indicators
from barcube.operators.bars import (
    ARRIVAL_ORDER,
    TIME_ORDER,
    build_ticker_series,
    get_distinct_tickers,
    filter_usable_bars,
)
from barcube.operators.stocks import with_attributes_skew_safe
from barcube.operators.watermarks import IS_DUE, IS_TOO_LATE, IS_WAITING, Watermark
from barcube.schemas import BAR_VALUES, MEASURES
from barcube.settings import IndicatorPeriods, RsiZones, WindowGeometry
from barcube.sources.buckets import TableBuckets, BucketOverwrite
from barcube.sources.scratch import materialize
from barcube.sources.store import WriteRoute, Transaction
from barcube.streaming.job import StreamJob
from barcube.streaming.tails import LookbackState

LIVE_INDICATORS = "live_indicators"
ORDERED_INDICATORS = "ordered_indicators"
TOO_LATE_BARS = "too_late_bars"
RSI_ALERTS = "rsi_alerts"

_BUFFERED_BARS = "waiting_bars"
_BAR_COLUMNS = ("seq", "ts", "ticker", *BAR_VALUES)
_INDICATOR_COLUMNS = ("seq", "ticker", "ts", "bar_no", *MEASURES)


def indicators_on_arrival(periods: IndicatorPeriods = IndicatorPeriods()) -> StreamJob:
    """Append each bar's indicators to `LIVE_INDICATORS` in arrival order. Late bars are not reordered."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> int:
        state = _load_indicator_state(transaction, LIVE_INDICATORS, batch_df, periods)
        series = indicators.build_indicator_series(
            batch_df, periods, ARRIVAL_ORDER, state.stored
        )
        return state.append_new(series.rows(), LIVE_INDICATORS, _INDICATOR_COLUMNS)

    return StreamJob("indicators_on_arrival", process_batch)


def indicators_in_time_order(
    periods: IndicatorPeriods = IndicatorPeriods(), delay_minutes: int = 10
) -> StreamJob:
    """Append indicators to `ORDERED_INDICATORS` in event-time order.

    Each ticker has its own watermark, `delay_minutes` behind its latest bar. A bar is buffered until
    the watermark reaches it, or routed to `TOO_LATE_BARS` if it arrives behind the watermark. When
    the feed ends, call `release_waiting` to flush the remaining bars.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> int:
        if transaction.notes.get("feed_ended"):
            raise ValueError("the waiting bars were released, so the feed can't go on")
        tickers_df = filter_usable_bars(batch_df)
        if len(transaction.partitions(_BUFFERED_BARS)) > 1:
            # Both state tables need the batch's buckets, so share a single scan of the ticker column.
            tickers_df = get_distinct_tickers(
                materialize(batch_df.select("ticker").distinct())
            )
        buffer = TableBuckets(transaction, _BUFFERED_BARS, tickers_df)
        state = _load_indicator_state(
            transaction, ORDERED_INDICATORS, batch_df, periods, tickers_df
        )
        # A ticker's latest bar is always buffered, which preserves its watermark across batches.
        bars = buffer.with_stored(batch_df.select(*_BAR_COLUMNS))
        series = indicators.build_indicator_series(
            bars, periods, TIME_ORDER, state.stored, divider=Watermark(delay_minutes)
        )
        side_outputs = BucketOverwrite(buffer, IS_WAITING, _BAR_COLUMNS), WriteRoute(
            TOO_LATE_BARS, IS_TOO_LATE, _BAR_COLUMNS
        )
        return state.append_new(
            series.rows(),
            ORDERED_INDICATORS,
            _INDICATOR_COLUMNS,
            *side_outputs,
            only=IS_DUE,
        )

    return StreamJob("indicators_in_time_order", process_batch)


def release_waiting(
    transaction: Transaction, periods: IndicatorPeriods = IndicatorPeriods()
) -> int:
    """Compute indicators for the bars still buffered by `indicators_in_time_order`, and mark the feed as ended."""
    buffered_df = transaction.read(_BUFFERED_BARS)
    state = _load_indicator_state(transaction, ORDERED_INDICATORS, buffered_df, periods)
    indicators_df = indicators.build_indicator_series(
        buffered_df, periods, TIME_ORDER, state.stored
    ).rows()
    transaction.empty(_BUFFERED_BARS)
    transaction.empty(state.table)
    transaction.notes["feed_ended"] = True
    return transaction.append(
        ORDERED_INDICATORS,
        indicators_df.filter("earlier_total IS NULL").select(*_INDICATOR_COLUMNS),
    )


def rsi_alerts(
    stocks_df: DataFrame,
    periods: int = IndicatorPeriods().rsi,
    zones: RsiZones = RsiZones(),
    warmup: int = WindowGeometry().warmup,
) -> StreamJob:
    """Append a row to `RSI_ALERTS` whenever a ticker becomes overbought or oversold after its warm-up period."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> int:
        transaction.keep_constant(alert_periods=periods)
        # Keep one more bar than the RSI needs, to determine the ticker's previous zone.
        state = LookbackState(transaction, f"{RSI_ALERTS}_tails", batch_df, periods + 1)
        series = build_ticker_series(
            batch_df, ARRIVAL_ORDER, periods + 1, tails=state.stored
        )
        series = series.compute(indicators.rsi(series, "rsi_14", periods))
        series = series.derive(zone=indicators.rsi_zone("rsi_14", zones))
        enters_alert_zone = f"zone <> 'neutral' AND NOT (zone <=> {series.lag('zone')})"
        flagged = series.derive(
            alerts=f"earlier_total IS NULL AND bar_no > {warmup} AND {enters_alert_zone}"
        )

        def append_alerts(df: DataFrame) -> int:
            alerts_df = with_attributes_skew_safe(df, stocks_df, "sector").selectExpr(
                "seq", "ticker", "ts", "sector", "zone", "rsi_14", "close_price"
            )
            return transaction.append(RSI_ALERTS, alerts_df)

        return state.advance(
            flagged.rows(), "alerts", ["seq", "zone", "rsi_14"], append_alerts
        )

    return StreamJob("rsi_alerts", process_batch)


def _load_indicator_state(
    transaction: Transaction,
    table: str,
    bars: DataFrame,
    periods: IndicatorPeriods,
    tickers_df: DataFrame | None = None,
) -> LookbackState:
    transaction.keep_constant(indicators=asdict(periods))
    return LookbackState(
        transaction,
        f"{table}_tails",
        bars,
        indicators.get_required_tail_length(periods),
        indicators.STATE_COLUMNS,
        tickers_df,
    )
