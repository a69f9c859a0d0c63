"""Compute indicators and count windows for each spec in a settings table.

Distinct settings are processed in batches, with one pass over the bars per batch. The results are then
joined back to the specs that share each setting.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame

from barcube.functions.columns import derive, explode_structs, struct_of
from barcube.operators import count_windows, indicators
from barcube.operators.bars import build_ticker_series
from barcube.operators.series import Passes, Series
from barcube.settings import IndicatorPeriods, RsiZones, WindowGeometry

_SETTINGS_PER_PASS = 32
_GEOMETRY_COLUMNS = ("window_size", "slide", "warmup", "min_bars")


def compute_sma_per_spec(bars: DataFrame, specs: DataFrame) -> DataFrame:
    """Compute the SMA, returning one row per valid SMA spec and bar."""
    valid_specs = _filter_specs_by_kind(specs, "SMA", IndicatorPeriods().sma)
    return _compute_indicator_per_spec(
        bars, valid_specs, "sma", indicators.sma, lambda periods: periods - 1
    )


def compute_ema_per_spec(bars: DataFrame, specs: DataFrame) -> DataFrame:
    """Compute the EMA, returning one row per valid EMA spec and bar."""
    valid_specs = _filter_specs_by_kind(specs, "EMA", IndicatorPeriods().ema)
    return _compute_indicator_per_spec(
        bars, valid_specs, "ema", indicators.ema, lambda periods: 0
    )


def compute_rsi_per_spec(
    bars: DataFrame, specs: DataFrame, zones: RsiZones = RsiZones()
) -> DataFrame:
    """Compute the RSI and its zone, returning one row per valid RSI spec and bar."""
    valid_specs = _filter_specs_by_kind(specs, "RSI", IndicatorPeriods().rsi)
    rsi_rows = _compute_indicator_per_spec(
        bars, valid_specs, "rsi", indicators.rsi, lambda periods: periods
    )
    return derive(rsi_rows, zone=indicators.rsi_zone("rsi", zones))


def compute_windows_per_spec(bars: DataFrame, specs: DataFrame) -> DataFrame:
    """Aggregate count windows, returning one row per valid window spec, ticker and closed window."""
    valid_specs = specs.filter(
        "window_size > 0 AND slide > 0 AND warmup >= 0 AND min_bars IS NOT NULL"
    )
    series = build_ticker_series(bars)

    def compute_batch(settings: Sequence[tuple]) -> DataFrame:
        window_ranges = [
            struct_of(
                setting=index,
                **count_windows.window_range_exprs(WindowGeometry(*setting)),
            )
            for index, setting in enumerate(settings)
        ]
        windows = series.per_series(
            lambda numbered_bars: count_windows.summarize_windows(
                numbered_bars.selectExpr("*", explode_structs(window_ranges)).filter(
                    count_windows.IS_IN_A_WINDOW
                ),
                keys=("setting", "ticker"),
                volume_sum=("sum", "volume"),
                high_price=("max", "high_price"),
                low_price=("min", "low_price"),
            )
        )
        value_exprs = [
            f"array({', '.join(map(str, column))})[setting]"
            for column in zip(*settings)
        ]
        return derive(
            windows,
            bar_count="int(bar_count)",
            **dict(zip(_GEOMETRY_COLUMNS, value_exprs)),
        ).drop("setting")

    return _evaluate_specs(valid_specs, _GEOMETRY_COLUMNS, compute_batch).drop(
        *_GEOMETRY_COLUMNS
    )


def _filter_specs_by_kind(
    specs: DataFrame, kind: str, default_periods: int
) -> DataFrame:
    return derive(
        specs.filter(f"kind = '{kind}'"),
        periods=f"coalesce(periods, {default_periods})",
    ).filter("periods > 0")


def _compute_indicator_per_spec(
    bars: DataFrame,
    specs: DataFrame,
    name: str,
    build_passes: Callable[[Series, str, int], Passes],
    get_lookback: Callable[[int], int],
) -> DataFrame:
    def compute_batch(settings: Sequence[tuple]) -> DataFrame:
        lengths = [length for (length,) in settings]
        series = build_ticker_series(bars, lookback=max(map(get_lookback, lengths)))
        wide_df = series.compute(
            *(build_passes(series, f"{name}_{length}", length) for length in lengths)
        ).rows()
        indicator_structs = [
            struct_of(periods=length, **{name: f"{name}_{length}"})
            for length in lengths
        ]
        return wide_df.selectExpr(
            "seq", "ticker", "ts", explode_structs(indicator_structs)
        )

    return _evaluate_specs(specs, ["periods"], compute_batch)


def _evaluate_specs(
    specs: DataFrame,
    columns: Sequence[str],
    compute_batch: Callable[[Sequence[tuple]], DataFrame],
) -> DataFrame:
    """Run `compute_batch` on the distinct values of `columns` and join the results back to each `spec_id`."""
    # With no specs, use a placeholder setting so that the empty result still has the right schema.
    settings = sorted(specs.select(*columns).distinct().collect()) or [
        (1,) * len(columns)
    ]
    results = reduce(
        DataFrame.union, map(compute_batch, batched(settings, _SETTINGS_PER_PASS))
    )
    return results.join(specs.select("spec_id", *columns), list(columns)).select(
        "spec_id", *results.columns
    )
