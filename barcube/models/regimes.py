"""Detect calm and stressed market regimes from all tickers' returns and volumes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from barcube.functions.clock import MINUTES_PER_DAY, minute_start
from barcube.functions.columns import derive, summarize
from barcube.models.fitting import (
    fit_best_kmeans,
    double_array,
    logistic,
    weighted_sum,
    with_feature_vector,
)
from barcube.operators.market import compute_minute_returns
from barcube.sources.scratch import materialize_with_metrics

_FEATURES = ("volatility", "activity")

# Bucket width for seasonal adjustment: minutes are compared with the same time-of-day bucket across days.
_SEASON_MINUTES = 15
# Pseudo-count of baseline observations, which shrinks thinly traded minutes towards normal levels.
_PRIOR_OBSERVATIONS = 10


def compute_market_conditions(
    bars: DataFrame, smoothing_minutes: int = 10
) -> DataFrame:
    """Compute trailing market volatility and trading activity per minute, on a log scale.

    Both are normalized per ticker and adjusted for time-of-day seasonality, so neither
    a few large tickers nor the daily spike at the open is mistaken for stress.
    """
    ticker_window = "OVER (PARTITION BY ticker)"
    returns_df = derive(
        compute_minute_returns(bars),
        move="abs(minute_return)",
        flow="log1p(greatest(volume_sum, 0))",
    )
    normalized_df = derive(
        returns_df,
        move=f"try_divide(move, avg(move) {ticker_window})",
        flow=f"flow - avg(flow) {ticker_window}",
    )
    minutes_df = summarize(
        normalized_df,
        ["minute_no"],
        ticker_count="count(*)",
        movers="count(move)",
        move="avg(move)",
        flow="avg(flow)",
    )

    seasonal_window = (
        f"OVER (PARTITION BY minute_no % {MINUTES_PER_DAY} DIV {_SEASON_MINUTES})"
    )
    adjusted_df = derive(
        minutes_df,
        move=f"coalesce(try_divide(move, median(move) {seasonal_window}), 1)",
        flow=f"flow - median(flow) {seasonal_window}",
    )
    trailing_window = (
        f"OVER (PARTITION BY minute_no DIV {MINUTES_PER_DAY} ORDER BY minute_no "
        f"RANGE {smoothing_minutes - 1} PRECEDING)"
    )
    prior = _PRIOR_OBSERVATIONS
    return adjusted_df.selectExpr(
        "minute_no",
        "ticker_count",
        f"ln((sum(move * movers) {trailing_window} + {prior}) / (sum(movers) {trailing_window} + {prior})) AS volatility",
        f"sum(flow * ticker_count) {trailing_window} / (sum(ticker_count) {trailing_window} + {prior}) AS activity",
    )


def detect_market_regimes(
    bars: DataFrame, min_volatility_ratio: float = 1.25
) -> DataFrame:
    """Label each traded minute by the nearer of two centroids fitted on `compute_market_conditions`.

    The output ratios are 1 under normal conditions. If the upper centroid is less than
    `min_volatility_ratio` times as volatile as the lower one, every minute is labelled calm.
    """
    conditions_df, metrics = materialize_with_metrics(
        compute_market_conditions(bars),
        varies="min(volatility) < max(volatility)",
        weight="sum(ticker_count)",
    )
    probability_sql = "0D"
    if metrics["varies"]:
        model = fit_best_kmeans(
            with_feature_vector(conditions_df, double_array(_FEATURES)),
            k=2,
            weightCol="ticker_count",
        )
        calm, stressed = sorted(model.clusterCenters(), key=sum)
        if stressed[0] - calm[0] >= math.log(min_volatility_ratio):
            # The log odds between two isotropic Gaussians of equal variance are linear in the features.
            variance = max(
                model.summary.trainingCost / (len(_FEATURES) * metrics["weight"]), 1e-9
            )
            weights = (stressed - calm) / variance
            probability_sql = logistic(
                weighted_sum(weights, _FEATURES, -weights @ (calm + stressed) / 2)
            )
    return derive(conditions_df, stress_probability=probability_sql).selectExpr(
        f"{minute_start('minute_no')} AS minute_ts",
        "ticker_count",
        "exp(volatility) AS volatility_ratio",
        "exp(activity) AS volume_ratio",
        "stress_probability",
        "IF(stress_probability > 0.5, 'stressed', 'calm') AS regime",
    )
