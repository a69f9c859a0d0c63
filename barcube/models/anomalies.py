"""Anomaly scoring for closed windows, based on their distance from typical feature values."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from barcube.functions.columns import derive, struct_of, summarize
from barcube.functions.exact import relative_change
from barcube.models.fitting import clip_sql, weighted_sum
from barcube.operators.bars import build_ticker_series
from barcube.operators.count_windows import get_closing_bars
from barcube.operators.indicators import rsi, sma
from barcube.settings import IndicatorPeriods, WindowGeometry
from barcube.sources.scratch import materialize

FEATURES = (
    "price_change",
    "volatility",
    "bar_range",
    "volume_surge",
    "volume_peak",
    "sma_gap",
    "rsi",
)

# Scaled features are clipped to this limit for fitting, so outliers don't inflate the covariance.
_FIT_CLIP_LIMIT = 4
# Added to the covariance diagonal to keep it well-conditioned when features are collinear.
_RIDGE = 0.05
# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_NORMAL_SPAN = 2.563


def compute_window_features(
    bars: DataFrame,
    geometry: WindowGeometry = WindowGeometry(),
    periods: IndicatorPeriods = IndicatorPeriods(),
) -> DataFrame:
    """Compute `FEATURES` for each closed window. All are independent of a ticker's price and volume scale."""
    window_size = geometry.size
    series = build_ticker_series(
        bars, lookback=max(2 * window_size, periods.sma, periods.rsi)
    )
    series = series.derive(
        traded="greatest(volume, 0)",
        span="coalesce(try_divide(abs(double(high_price - low_price)), abs(double(high_price))), 0)",
    )
    window_aggs = {
        "before": series.trailing("first(close_ticks)", window_size),
        # Exclude the first bar's return, which depends on a close outside the window.
        "squares": series.trailing("sum(change * change)", max(window_size - 1, 1)),
        "mean_span": series.trailing("avg(span)", window_size),
        "peak": series.trailing("max(traded)", window_size),
    }
    series = series.compute(
        [window_aggs],
        series.trailing_sum("volume_sum", "traded", window_size),
        series.trailing_sum("both_sums", "traded", 2 * window_size),
        sma(series, "sma", periods.sma),
        rsi(series, "rsi", periods.rsi),
    )
    return get_closing_bars(series.rows(), geometry).selectExpr(
        "ticker",
        "window_no",
        "ts AS window_end_ts",
        f"coalesce({relative_change('close_ticks', 'before')}, 0) AS price_change",
        "ln(sqrt(squares) + 1e-4) AS volatility",
        "ln(mean_span + 1e-4) AS bar_range",
        "log1p(volume_sum) - log1p(both_sums - volume_sum) AS volume_surge",
        "log1p(peak) - log1p(volume_sum) AS volume_peak",
        f"coalesce({relative_change('double(close_price)', 'double(sma)')}, 0) AS sma_gap",
        "double(rsi) AS rsi",
    )


def score_windows(features_df: DataFrame, review_threshold: float = 6.0) -> DataFrame:
    """Score each window by robust Mahalanobis distance and report the feature with the largest deviation.

    Typical windows score about 2 to 3. Scores above `review_threshold` are flagged with `needs_review`.
    """
    features_df = materialize(features_df)
    quantiles = summarize(
        features_df,
        [],
        **{
            name: f"approx_percentile({name}, array(0.1, 0.5, 0.9), 1000)"
            for name in FEATURES
        },
    ).first()
    scaling_exprs = {}
    for name in FEATURES:
        p10, median, p90 = quantiles[name] or (0.0, 0.0, 0.0)
        scaling_exprs[name] = (
            f"({name} - {median!r}D) / {(p90 - p10) / _NORMAL_SPAN or 1.0!r}D"
        )
    scaled_df = derive(features_df, **scaling_exprs)

    clipped_df = derive(
        scaled_df, **{name: clip_sql(name, _FIT_CLIP_LIMIT) for name in FEATURES}
    )
    moments_sql = ", ".join(
        f"coalesce(avg({a} * {b}), 0)" for a in FEATURES for b in FEATURES
    )
    moments = summarize(clipped_df, [], moments=f"array({moments_sql})").first().moments
    covariance = np.reshape(moments, (len(FEATURES), -1)) + _RIDGE * np.eye(
        len(FEATURES)
    )
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))

    squared_distance_sql = " + ".join(
        f"pow({weighted_sum(row, FEATURES)}, 2)" for row in whitening
    )
    deviations_sql = ", ".join(
        struct_of(size=f"abs({name})", feature=f"'{name}'") for name in FEATURES
    )
    scored_df = scaled_df.selectExpr(
        "ticker",
        "window_no",
        "window_end_ts",
        f"sqrt({squared_distance_sql}) AS anomaly_score",
        f"greatest({deviations_sql}).feature AS main_cause",
    )
    return derive(scored_df, needs_review=f"anomaly_score > {review_threshold}")
