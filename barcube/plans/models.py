"""Machine learning jobs that train on bar data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barcube.models import anomalies, clusters, factor, forecasts, regimes, sectors
from barcube.plans import CUTOVER
from barcube.sources.dataset import read_table, read_tables


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's loading on the dominant common factor of minute returns."""
    return factor.compute_factor_loadings(read_table(spark, data_dir, "bars"))


def volume_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into four clusters by intraday volume profile."""
    return clusters.cluster_profiles(
        clusters.compute_volume_profiles(read_table(spark, data_dir, "bars"))
    )


def forecast_window_volume(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOVER
) -> DataFrame:
    """Forecast the volume of the next five bars for each window from `cutoff` onward."""
    return forecasts.forecast_volume(
        read_table(spark, data_dir, "bars"), cutoff
    ).predictions


def predict_window_direction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOVER
) -> DataFrame:
    """Predict the probability of a higher price five bars ahead for each window from `cutoff` onward."""
    return forecasts.predict_direction(
        read_table(spark, data_dir, "bars"), cutoff
    ).predictions


def suggest_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sector inferred from each ticker's price movements alongside its assigned sector."""
    return sectors.suggest_sectors(
        *read_tables(spark, data_dir, "bars", "stored_stocks")
    )


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each traded minute with its market regime: calm or stressed."""
    return regimes.detect_market_regimes(read_table(spark, data_dir, "bars"))


def window_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each closed window from its price, volume and indicator features."""
    return anomalies.score_windows(
        anomalies.compute_window_features(read_table(spark, data_dir, "bars"))
    )
