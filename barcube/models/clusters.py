"""Cluster tickers by their intraday volume profiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from barcube.functions import clock
from barcube.functions.columns import derive, struct_of, summarize
from barcube.models.fitting import fit_best_kmeans, with_feature_vector
from barcube.operators.bars import filter_usable_bars
from barcube.settings import TradingHours
from barcube.sources.scratch import materialize_with_metrics

_CONVERGENCE_TOLERANCE = 1e-6


def compute_volume_profiles(
    bars: DataFrame,
    min_bars: int = 200,
    period_minutes: int = 30,
    hours: TradingHours = TradingHours(),
) -> DataFrame:
    """Compute each period's share of positive volume for tickers with at least `min_bars` regular-session bars."""
    traded_df = filter_usable_bars(bars).filter(
        f"volume > 0 AND {clock.is_market_open('ts', hours)}"
    )
    period_sql = f"{clock.minute_of_day('ts', hours)} DIV {period_minutes} AS period"
    periods_df = summarize(
        traded_df, ["ticker", period_sql], bars="count(*)", volume="sum(volume)"
    )
    share_exprs = [
        f"sum(IF(period = {n}, volume, 0)) / sum(volume)"
        for n in range(math.ceil(clock.regular_minutes(hours) / period_minutes))
    ]
    profiles_df = summarize(
        periods_df,
        ["ticker"],
        bars="sum(bars)",
        profile=f"array({', '.join(share_exprs)})",
    )
    return profiles_df.filter(f"bars >= {min_bars}").drop("bars")


def cluster_profiles(profiles_df: DataFrame, k: int = 4) -> DataFrame:
    """Cluster the profiles with k-means and add `cluster_id`."""
    profiles_df, metrics = materialize_with_metrics(
        profiles_df, differ="min(xxhash64(profile)) < max(xxhash64(profile))"
    )
    if not metrics["differ"]:
        return derive(profiles_df, cluster_id="0")
    centroids = fit_best_kmeans(
        with_feature_vector(profiles_df, "profile"), k=k
    ).clusterCenters()
    return _nearest(profiles_df, _add_missing_clusters(profiles_df, centroids, k)).drop(
        "distance"
    )


def _add_missing_clusters(
    profiles_df: DataFrame, centroids: list[Sequence[float]], k: int
) -> list[Sequence[float]]:
    """Add centroids when MLlib returns fewer than `k` clusters. Each is seeded from the profile
    farthest from its centroid, then Lloyd's iterations run until the cost stops decreasing.
    """
    means_sql = ", ".join(
        f"avg(profile[{period}])" for period in range(len(centroids[0]))
    )
    previous_cost = math.inf
    while True:
        stats = summarize(
            _nearest(profiles_df, centroids),
            ["cluster_id"],
            mean=f"array({means_sql})",
            cost="sum(distance)",
            farthest="IF(min(profile) < max(profile), max(struct(distance, profile)), NULL)",
        ).collect()
        cost = sum(cluster.cost for cluster in stats)
        seeds = [
            cluster.farthest for cluster in stats if cluster.farthest and len(stats) < k
        ]
        if not seeds and cost >= previous_cost * (1 - _CONVERGENCE_TOLERANCE):
            return centroids
        centroids = [cluster.mean for cluster in sorted(stats)] + [
            seed.profile for seed in sorted(seeds)[-1:]
        ]
        previous_cost = cost


def _nearest(df: DataFrame, centroids: list[Sequence[float]]) -> DataFrame:
    """Add the `cluster_id` of each profile's nearest centroid and the squared `distance` to it."""
    candidate_exprs = [
        struct_of(
            distance=" + ".join(
                f"pow(profile[{i}] - {float(share)!r}D, 2)"
                for i, share in enumerate(centroid)
            ),
            cluster_id=cluster_id,
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    return derive(df, nearest=f"array_min(array({', '.join(candidate_exprs)}))").select(
        *df.columns, "nearest.*"
    )
