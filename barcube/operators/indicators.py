"""Technical indicators per ticker: return, range, dollar volume, VWAP, SMA, EMA and RSI.

Lookback windows are row-based, include the current bar, are partial at the start of a series, and
span gaps and trading days. Only VWAP resets daily. The same code handles full and incremental
loads, and runs entirely as window expressions in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barcube.functions.clock import trade_date
from barcube.functions.columns import derive, explode_structs, struct_of
from barcube.functions.exact import (
    TICKS_PER_UNIT,
    dollar_volume,
    from_ticks,
    round_half_away_from_zero,
    relative_change,
    rounded_change,
    rounded_quotient,
    to_ticks,
)
from barcube.operators.bars import TIME_ORDER, build_ticker_series
from barcube.operators.series import (
    DecayedSum,
    SeriesSplitter,
    Passes,
    RunningAggregate,
    Series,
)
from barcube.schemas import MEASURES, PRICES
from barcube.settings import IndicatorPeriods, RsiZones

# Unrounded state that the next incremental load resumes from. Set only on each ticker's last bar.
STATE_COLUMNS = ("ema_state", "turnover_state", "volume_state")

_BIGINT_SAFE_LIMIT = 2.0**61


def sma(series: Series, name: str, periods: int, price: str = "close_price") -> Passes:
    """Build the passes for a simple moving average, also output as `<name>_ticks`. Looks back `periods - 1` bars."""
    mean = rounded_quotient(name, f"least(row_no, {periods})")
    return [
        *series.trailing_sum(name, _ticks(price), periods),
        {name: from_ticks(mean), f"{name}_ticks": mean},
    ]


def rsi(series: Series, name: str, periods: int, price: str = "close_price") -> Passes:
    """Build the passes for an unsmoothed relative strength index: gains as a percentage of gains plus losses.

    RSI is 100 when there are no losses, even if prices are flat. Looks back `periods` bars.
    """
    change = "change"
    gains = f"_{name}_gains"
    losses = f"_{name}_losses"
    passes = []
    if price != "close_price":
        change = f"_{name}_change"
        previous = f"_{name}_previous"
        passes = [
            {previous: series.lag(_ticks(price))},
            {change: f"coalesce({relative_change(_ticks(price), previous)}, 0)"},
        ]
    gain_sums = series.trailing_real_sum(gains, f"greatest({change}, 0)", periods)
    loss_sums = series.trailing_real_sum(losses, f"greatest(-{change}, 0)", periods)
    thousandths = (
        f"IF({losses} = 0, 100000, floor(1e5 * {gains} / ({gains} + {losses}) + 0.5))"
    )
    return [
        *passes,
        *(gain_pass | loss_pass for gain_pass, loss_pass in zip(gain_sums, loss_sums)),
        {name: thousandths},
        {name: f"CAST({name} * 0.001 AS DECIMAL(6,3))"},
    ]


def ema(
    series: Series,
    name: str,
    span: int,
    price: str = "close_price",
    state: str | None = None,
) -> Passes:
    """Build the passes for a full-history exponential moving average, also output unrounded as `<name>_ticks`.

    `state` names the column in the tail rows to resume from.
    """
    decay = (span - 1) / (span + 1)
    term = _resume_from_state_sql(
        f"{_ticks(price)} * IF(row_no = 1, 1, {1 - decay!r}D)", state
    )
    return [
        {f"{name}_ticks": DecayedSum(term, decay)},
        {name: from_ticks(round_half_away_from_zero(f"{name}_ticks"))},
    ]


def vwap(
    series: Series, name: str, prices: Sequence[str], incremental: bool = False
) -> Passes:
    """Build the passes for the intraday volume-weighted mean of `prices` and its turnover and volume sums.

    Falls back to the last of `prices` when cumulative volume is not positive. The series must have been
    built with `_vwap_weight` as its weight.
    """
    sum_type = (
        "BIGINT" if series.profile.heaviest < _BIGINT_SAFE_LIMIT else "DECIMAL(38,0)"
    )
    volume = f"CAST(volume AS {sum_type})"
    terms = {"turnover": f"{to_ticks(' + '.join(prices))} * {volume}", "volume": volume}
    if incremental:
        terms = {
            kind: _resume_from_state_sql(term, f"CAST({kind}_state AS {sum_type})")
            for kind, term in terms.items()
        }
    mean = vwap_sql(
        f"{name}_turnover", f"{name}_volume", _ticks(prices[-1]), len(prices)
    )
    return [
        *_build_daily_sum_passes(
            series, {f"{name}_{kind}": term for kind, term in terms.items()}
        ),
        {name: mean},
    ]


def rsi_zone(rsi: str, zones: RsiZones = RsiZones()) -> str:
    return f"""CASE
        WHEN {rsi} > {zones.overbought} THEN 'overbought'
        WHEN {rsi} < {zones.oversold} THEN 'oversold'
        ELSE 'neutral' END"""


def get_required_tail_length(periods: IndicatorPeriods) -> int:
    """Return the number of prior bars per ticker that `build_indicator_series` needs to resume."""
    return max(periods.sma - 1, periods.rsi)


def build_indicator_series(
    bars: DataFrame,
    periods: IndicatorPeriods = IndicatorPeriods(),
    order: Sequence[str] = TIME_ORDER,
    tails: DataFrame | None = None,
    lookback: int = 0,
    also: Sequence[Callable[[Series], Passes]] = (),
    divider: SeriesSplitter | None = None,
) -> Series:
    """Build each ticker's series with all `MEASURES` and `STATE_COLUMNS`.

    `tails` holds the last bars of previous loads with their `STATE_COLUMNS`. These rows are included in the
    output with their existing measures, or nulls if absent. `lookback` requests preceding rows for windows over raw
    bar values. `also` lists extra indicator builders that share the passes. Each `divider` split is computed separately.
    """
    incremental = tails is not None
    weight = _vwap_weight(periods.vwap_prices)
    tail_measures = {
        name: f"_earlier.{name}"
        for name in MEASURES
        if incremental and name in tails.columns
    }
    if tail_measures:
        # Pack the measures into a struct so each new bar carries only one null through each pass.
        tails = derive(tails, _earlier=f"struct({', '.join(tail_measures)})").drop(
            *tail_measures
        )
    if incremental:
        weight = _resume_from_state_sql(
            weight, "abs(double(turnover_state)) + 3 * abs(double(volume_state))"
        )
    lookback = max(lookback, get_required_tail_length(periods))
    series = build_ticker_series(
        bars, order, lookback, tails=tails, weight=weight, divider=divider
    )
    series = series.compute(
        sma(series, "sma_20", periods.sma, periods.sma_price),
        rsi(series, "rsi_14", periods.rsi, periods.rsi_price),
        ema(
            series,
            "ema_9",
            periods.ema,
            periods.ema_price,
            "ema_state" if incremental else None,
        ),
        vwap(series, "vwap", periods.vwap_prices, incremental),
        *(build_passes(series) for build_passes in also),
    )
    series = series.derive(
        bar_return=f"coalesce({rounded_change('close_ticks', 'previous_ticks')}, "
        "IF(previous_ticks <> 0, NULL, 0))",
        bar_range="CAST(high_price - low_price AS DECIMAL(18,4))",
        dollar_volume=dollar_volume(),
    )
    if incremental:
        series = series.derive(
            **{
                name: f"IF(earlier_total IS NULL, {name}, {tail_measures.get(name, 'NULL')})"
                for name in MEASURES
            }
        )
    return series.derive(
        ema_state="IF(row_no = row_total, ema_9_ticks, NULL)",
        turnover_state="CAST(IF(row_no = row_total, vwap_turnover, NULL) AS DECIMAL(38,0))",
        volume_state="CAST(IF(row_no = row_total, vwap_volume, NULL) AS DECIMAL(38,0))",
    )


def compute_bar_measures(
    bars: DataFrame, periods: IndicatorPeriods = IndicatorPeriods()
) -> DataFrame:
    """Return the usable bars with `bar_no`, `bar_total` and all `MEASURES`, computed in time order.

    A return or VWAP that overflows its column type is null.
    """
    indicators_df = build_indicator_series(bars, periods).rows()
    return indicators_df.selectExpr(*bars.columns, "bar_no", "bar_total", *MEASURES)


def compute_indicators_per_price(
    bars: DataFrame,
    periods: IndicatorPeriods = IndicatorPeriods(),
    prices: Sequence[str] = PRICES,
) -> DataFrame:
    """Compute VWAP, SMA, EMA and RSI in a single scan, returning one row per bar and `price_column`."""
    series = build_ticker_series(
        bars, lookback=get_required_tail_length(periods), weight=_vwap_weight(prices)
    )
    indicator_passes = [
        passes
        for price in prices
        for passes in (
            vwap(series, f"vwap_{price}", [price]),
            sma(series, f"sma_20_{price}", periods.sma, price),
            ema(series, f"ema_9_{price}", periods.ema, price),
            rsi(series, f"rsi_14_{price}", periods.rsi, price),
        )
    ]
    names = ("vwap", "sma_20", "ema_9", "rsi_14")
    price_structs = [
        struct_of(price_column=f"'{price}'", **{n: f"{n}_{price}" for n in names})
        for price in prices
    ]
    unpivoted_df = (
        series.compute(*indicator_passes)
        .rows()
        .selectExpr("seq", "ticker", "ts", explode_structs(price_structs))
    )
    return unpivoted_df.select("seq", "price_column", "ticker", "ts", *names)


def vwap_sql(turnover: str, volume: str, fallback: str, num_prices: int = 3) -> str:
    """Build the VWAP expression from summed `volume` and `turnover` (volume times a sum of `num_prices` prices, in ticks).

    Uses `fallback`, also in ticks, when the summed volume is not positive.
    """
    ticks = f"""CASE
        WHEN {volume} <= 0 THEN {fallback}
        WHEN abs(double({turnover})) < 3e18 * double({volume})
        THEN {rounded_quotient(turnover, f"{num_prices} * {volume}")} END"""
    return from_ticks(ticks, precision=18)


def _ticks(price: str) -> str:
    return "close_ticks" if price == "close_price" else to_ticks(price)


def _resume_from_state_sql(term: str, state: str | None) -> str:
    """Wrap `term` so a tail's last bar contributes its accumulated `state` and the other tail bars contribute zero."""
    return f"IF(earlier_total IS NULL, {term}, coalesce({state}, 0))" if state else term


def _vwap_weight(prices: Sequence[str]) -> str:
    """Return SQL for an upper bound on the magnitude of a bar's contribution to either VWAP sum."""
    price_bound = " + ".join(f"abs(bigint({price})) + 1" for price in prices)
    return f"({price_bound}) * {TICKS_PER_UNIT} * abs(double(volume))"


def _build_daily_sum_passes(series: Series, terms: dict[str, str]) -> Passes:
    """Build the passes for exact running sums that reset whenever the trade date changes between bars."""
    day = trade_date("ts")
    passes = [{"_starts_day": f"NOT ({day} <=> {series.lag(day)})"}, {}, {}]
    for name, term in terms.items():
        term_col = f"_{name}_term"
        total_col = f"_{name}_all"
        offset_col = f"_{name}_old"
        passes[0] |= {term_col: term, total_col: RunningAggregate("sum", term)}
        passes[1][offset_col] = RunningAggregate(
            "last", f"IF(_starts_day, {total_col} - {term_col}, NULL)"
        )
        passes[2][name] = f"{total_col} - {offset_col}"
    return passes
