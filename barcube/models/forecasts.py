"""Forecast a ticker's next few bars at each window close.

Models are trained only on windows whose outcome was known before a cutoff, and evaluated on
windows that close at or after it. Features use no data beyond a window's last bar.
"""

from __future__ import annotations

import logging
from datetime import date, datetime
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from barcube.functions import clock
from barcube.functions.columns import derive, summarize
from barcube.models.fitting import (
    clip_sql,
    double_array,
    logistic,
    weighted_sum,
    with_feature_vector,
)
from barcube.operators.bars import build_ticker_series
from barcube.operators.count_windows import get_closing_bars
from barcube.operators.indicators import rsi
from barcube.operators.series import Series
from barcube.settings import IndicatorPeriods, TradingHours, WindowGeometry
from barcube.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

_VOLUME_LOOKBACKS = (1, 5, 15, 60, 390)
_TREND_LOOKBACKS = (10, 30, 90)
# Log values are summed as fixed-point integers (millionths) to keep trailing sums exact.
_MILLIONTHS = 1_000_000


class Forecast(NamedTuple):
    """Predictions and mean squared errors on the test set. The errors are None if the test set is empty."""

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None


def forecast_volume(
    bars: DataFrame,
    cutoff: date | datetime,
    horizon: int = 5,
    geometry: WindowGeometry = WindowGeometry(),
    hours: TradingHours = TradingHours(),
) -> Forecast:
    """Forecast the volume of the next `horizon` bars using ridge regression on a log1p scale.

    Features cover short- and long-term volume and the time of day. The baseline repeats the volume
    of the last `horizon` bars, and is also the fallback when training data is insufficient.
    """
    series = build_ticker_series(
        bars, lookback=max(horizon, *_VOLUME_LOOKBACKS), lookahead=horizon
    )
    log_volume_sql = f"bigint({_MILLIONTHS} * log1p(greatest(volume, 0)))"
    series = series.compute(
        series.trailing_sum("recent", "volume", horizon),
        *(
            series.trailing_sum(f"logs_{n}", log_volume_sql, n)
            for n in _VOLUME_LOOKBACKS
        ),
    )
    series = series.derive(
        naive_volume="greatest(recent, 0)",
        actual_volume=f"greatest({series.lead('recent', horizon)}, 0)",
        minute=clock.minute_of_day("ts", hours),
        is_open=clock.is_market_open("ts", hours),
    )
    minutes_to_close_sql = f"({clock.regular_minutes(hours)} - minute)"
    features = {
        "log_naive": "log1p(naive_volume)",
        **{
            f"level_{n}": f"logs_{n} / least(bar_no, {n}) / {_MILLIONTHS}"
            for n in _VOLUME_LOOKBACKS
        },
        "off_hours": "int(NOT is_open)",
        "about_to_open": f"IF(minute < 0, greatest({horizon} + minute + 1, 0), 0)",
        "just_opened": "IF(is_open, exp(-minute / 5), 0)",
        "morning": "IF(is_open, exp(-minute / 30), 0)",
        "afternoon": f"IF(is_open, exp(-{minutes_to_close_sql} / 30), 0)",
    }
    split = _TrainTestSplit.of(
        series,
        geometry,
        horizon,
        cutoff,
        features,
        "log1p(actual_volume)",
        ["actual_volume", "naive_volume"],
    )

    estimate_sql = "log_naive"
    if split.can_train:
        model = LinearRegression(solver="normal", regParam=1e-3).fit(split.training)
        estimate_sql = weighted_sum(model.coefficients, features, model.intercept)
    scored_df = derive(split.held_out, estimate=f"greatest({estimate_sql}, 0)")
    errors = _report_errors(
        "volume forecast", scored_df, "estimate", baseline="log_naive"
    )
    predictions_df = scored_df.selectExpr(
        "ticker",
        "window_no",
        "actual_volume",
        "naive_volume",
        "expm1(estimate) AS predicted_volume",
    )
    return Forecast(predictions_df, *errors)


def predict_direction(
    bars: DataFrame,
    cutoff: date | datetime,
    horizon: int = 5,
    geometry: WindowGeometry = WindowGeometry(),
    periods: IndicatorPeriods = IndicatorPeriods(),
) -> Forecast:
    """Predict the probability of a higher close `horizon` bars ahead using logistic regression.

    Features are counts of up and down moves or are bounded, so a price outlier can't dominate them.
    The baseline always predicts the positive class rate of the training set.
    """
    max_lookback = max(_TREND_LOOKBACKS)
    series = build_ticker_series(
        bars, lookback=max(max_lookback, periods.rsi, periods.sma), lookahead=horizon
    )
    went_up_sql = f"{series.lead('close_ticks', horizon)} > close_ticks"
    series = series.derive(went_up=went_up_sql, step="bigint(sign(change))").compute(
        rsi(series, "rsi", periods.rsi),
        series.trailing_sum("moves", "abs(step)", max_lookback),
        series.trailing_sum("closes", "close_ticks", periods.sma),
        *(series.trailing_sum(f"steps_{n}", "step", n) for n in _TREND_LOOKBACKS),
    )
    sma_gap_sql = f"coalesce(try_divide(close_ticks * least(bar_no, {periods.sma}), closes) - 1, 0)"
    features = {
        **{f"trend_{n}": f"steps_{n} / {n}" for n in _TREND_LOOKBACKS},
        "last_step": "step",
        "liveliness": f"ln((moves + 0.5) / least(bar_no, {max_lookback}))",
        "strength": "IF(moves = 0, 0, rsi - 50)",
        "above_sma": clip_sql(sma_gap_sql, 0.005),
    }
    split = _TrainTestSplit.of(
        series, geometry, horizon, cutoff, features, "int(went_up)", ["went_up"]
    )

    baseline_sql = probability_sql = (
        f"{0.5 if split.mean_label is None else split.mean_label!r}D"
    )
    if split.can_train:
        model = LogisticRegression(regParam=0.02, maxIter=30, tol=1e-5).fit(
            split.training
        )
        probability_sql = logistic(
            weighted_sum(model.coefficients, features, model.intercept)
        )
    scored_df = derive(split.held_out, up_probability=probability_sql)
    errors = _report_errors(
        "direction forecast", scored_df, "up_probability", baseline_sql
    )
    return Forecast(
        scored_df.selectExpr("ticker", "window_no", "went_up", "up_probability"),
        *errors,
    )


class _TrainTestSplit(NamedTuple):
    """Closed windows with known outcomes, split into training and test sets at the cutoff."""

    training: DataFrame
    held_out: DataFrame
    mean_label: float | None
    can_train: bool

    @classmethod
    def of(
        cls,
        series: Series,
        geometry: WindowGeometry,
        horizon: int,
        cutoff: date | datetime,
        features: dict[str, str],
        label_sql: str,
        outcome_cols: list[str],
    ) -> _TrainTestSplit:
        cutoff_sql = clock.timestamp_literal(cutoff)
        closing_df = get_closing_bars(
            series.derive(known_at=series.lead("ts", horizon)).rows(), geometry
        )
        examples_df = closing_df.filter(
            f"known_at < {cutoff_sql} OR (ts >= {cutoff_sql} AND known_at IS NOT NULL)"
        )
        examples_df, label_stats = materialize_with_metrics(
            examples_df.selectExpr(
                *(
                    "ticker",
                    "window_no",
                    *outcome_cols,
                    f"ts < {cutoff_sql} AS trains",
                    f"double({label_sql}) AS label",
                ),
                *(f"double({sql}) AS {name}" for name, sql in features.items()),
            ),
            mean="avg(IF(trains, label, NULL))",
            spread="max(IF(trains, label, NULL)) - min(IF(trains, label, NULL))",
            size="count_if(trains)",
        )
        can_train = label_stats["size"] > len(features) and label_stats["spread"] > 0
        if not can_train:
            log.warning(
                "the %d windows before %s teach nothing, so the baseline stands in",
                label_stats["size"],
                cutoff,
            )
        return cls(
            training=with_feature_vector(
                examples_df.filter("trains"), double_array(features)
            ),
            held_out=examples_df.filter("NOT trains"),
            mean_label=label_stats["mean"],
            can_train=can_train,
        )


def _report_errors(
    forecast_name: str, scored_df: DataFrame, prediction_col: str, baseline: str
) -> tuple[float | None, float | None]:
    metrics = summarize(
        scored_df,
        [],
        windows="count(*)",
        model=f"avg(pow({prediction_col} - label, 2))",
        baseline=f"avg(pow({baseline} - label, 2))",
    ).first()
    log.info(
        "%s on %d held-out windows: mean squared error %s, baseline %s",
        forecast_name,
        *metrics,
    )
    return metrics.model, metrics.baseline
