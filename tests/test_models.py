"""Models recover known patterns from synthetic bars and beat their baselines on held-out windows."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from barcube import schemas
from barcube.models import anomalies, clusters, factor, forecasts, regimes, sectors
from barcube.plans import models
from barcube.sources.dataset import read_table
from tests import brute_force
from tests.awkward_data import generate_edge_case_tables
from tests.building import (
    MARKET_OPEN,
    assign_seq,
    bar,
    make_df,
    generate_random_walk,
    stock,
    write_dataset,
)
from tests.comparing import in_order, rows_of

NEW_YEAR = date(2025, 1, 1)
MINUTES_PER_DAY = 24 * 60
JOBS = [
    models.market_factor_loadings,
    models.volume_profile_clusters,
    models.forecast_window_volume,
    models.predict_window_direction,
    models.suggest_sectors,
    models.market_regimes,
    models.window_anomaly_scores,
]


def make_bars_from_returns(returns, minutes=None, volumes=None):
    """Build bars from a matrix of minute returns, with one ticker (T0, T1, ...) per column."""
    closes = 1000 * np.cumprod(1 + returns, axis=0)
    return [
        bar(
            f"T{ticker}",
            int(row if minutes is None else minutes[row]),
            round(close, 4),
            100,
        )
        | ({} if volumes is None else {"volume": int(volumes[row, ticker])})
        for (row, ticker), close in np.ndenumerate(closes)
    ]


@pytest.mark.parametrize(
    "market", [0.0, 0.002], ids=["no clear factor", "clear factor"]
)
def test_loadings_match_leading_singular_vector(spark, market):
    rng = np.random.default_rng(1)
    returns = rng.normal(0, 0.002, (150, 25)) + rng.normal(0, market, (150, 1))
    bars = [row for row in make_bars_from_returns(returns) if rng.random() < 0.9]
    closes = np.full(returns.shape, np.nan)
    for row in bars:
        closes[(row["ts"] - MARKET_OPEN).seconds // 60, int(row["ticker"][1:])] = row[
            "close_price"
        ]
    observed_returns = closes[1:] / closes[:-1] - 1
    expected = np.linalg.svd(np.nan_to_num(observed_returns)).Vh[0]

    actual = rows_of(
        factor.compute_factor_loadings(make_df(spark, assign_seq(bars))),
        "int(substr(ticker, 2))",
        "*",
    )
    assert [row[2] for row in actual] == list(np.isfinite(observed_returns).sum(axis=0))
    assert (
        np.linalg.norm([row[3] for row in actual] - expected * np.sign(expected.sum()))
        < 5e-4
    )


@pytest.mark.parametrize("closes", [(10, 10), (10, 10.1)], ids=["flat", "one return"])
def test_loadings_have_unit_norm_on_minimal_input(spark, closes):
    bars = assign_seq(
        bar(ticker, minute, close)
        for ticker in "AB"
        for minute, close in enumerate(closes)
    )
    loadings = factor.compute_factor_loadings(make_df(spark, bars)).collect()
    assert [row.loading for row in loadings] == pytest.approx([0.5**0.5] * 2)


def test_anticorrelated_tickers_outweigh_ticker_that_dominates_unweighted_sum(spark):
    moves = {"UP": (0, 101), "INV": (0, 99), "C": (MINUTES_PER_DAY, 101)}
    bars = [
        bar(ticker, start + 3 * pair + minute, close)
        for ticker, (start, next_close) in moves.items()
        for pair in range(300)
        for minute, close in enumerate((100, next_close))
    ]
    loadings = dict(
        rows_of(
            factor.compute_factor_loadings(make_df(spark, assign_seq(bars))),
            "ticker",
            "loading",
        )
    )
    assert [loadings["C"], loadings["UP"] * loadings["INV"]] == pytest.approx(
        [0, -0.5], abs=1e-6
    )


def test_raises_when_loadings_do_not_converge(spark, monkeypatch):
    monkeypatch.setattr(factor, "_MAX_PASSES", 1)
    bars = make_bars_from_returns(np.random.default_rng(0).normal(0, 0.002, (30, 20)))
    with pytest.raises(ArithmeticError, match="no factor stands out"):
        factor.compute_factor_loadings(make_df(spark, assign_seq(bars)))


def test_four_distinct_profiles_form_four_clusters_even_when_similar(spark):
    extra_volumes = [10**8, 8000, 200] + [0] * 40
    bars = [
        bar(f"T{n}", m, volume=1000 + (m == 0) * extra)
        for n, extra in enumerate(extra_volumes)
        for m in range(390)
    ]
    clusters_df = clusters.cluster_profiles(
        clusters.compute_volume_profiles(make_df(spark, assign_seq(bars)))
    )
    sizes = dict(rows_of(clusters_df.groupBy("cluster_id").count()))
    assert (sorted(sizes), sorted(sizes.values())) == ([0, 1, 2, 3], [1, 1, 1, 40])


def test_tickers_with_same_volume_peak_share_a_cluster(spark):
    rng = np.random.default_rng(2)
    bars = [
        bar(
            f"{peak}.{n}",
            minute,
            volume=int(rng.integers(50, 100)) * (9 if minute // 30 == peak else 1),
        )
        for peak in (0, 4, 8, 12)
        for n in range(1 + peak)
        for minute in range(-10, 400, 5)
    ]
    profiles_df = clusters.compute_volume_profiles(
        make_df(spark, assign_seq([*bars, bar("THIN", 0)])), min_bars=78
    )
    assignments = clusters.cluster_profiles(profiles_df).collect()
    assert len(assignments) == 28
    assert len({row.cluster_id for row in assignments}) == 4
    assert len({(row.cluster_id, row.ticker.split(".")[0]) for row in assignments}) == 4

    volumes = np.reshape(
        [row["volume"] for row in bars if row["ticker"] == "0.0"][2:-2], (13, 6)
    )
    assert min(assignments).profile == pytest.approx(
        volumes.sum(axis=1) / volumes.sum()
    )


@pytest.mark.parametrize(
    "learn", [forecasts.forecast_volume, forecasts.predict_direction]
)
def test_forecasts_beat_their_baseline_on_held_out_windows(spark, data_root, learn):
    forecast = learn(read_table(spark, str(data_root / "sf0.01"), "bars"), NEW_YEAR)
    assert forecast.predictions.count() > 2000
    assert forecast.model_error < forecast.baseline_error


@pytest.mark.usefixtures("either_way")
def test_labels_are_computed_from_next_five_bars(spark):
    bars = generate_random_walk("A", 203, start=datetime(2024, 12, 31, 22))
    for row in bars[150:157]:
        row["volume"] = -1000
    bars = assign_seq(bars)
    expected = []
    for window_no, window_bars in brute_force.windows(bars).items():
        next_bars = bars[60 + 5 * window_no :][:5]
        if window_bars[-1]["ts"].year == 2025 and len(next_bars) == 5:
            volumes = [
                max(sum(row["volume"] for row in group), 0)
                for group in (next_bars, window_bars[-5:])
            ]
            expected.append(
                (
                    window_no,
                    *volumes,
                    next_bars[-1]["close_price"] > window_bars[-1]["close_price"],
                )
            )

    volumes = forecasts.forecast_volume(make_df(spark, bars), NEW_YEAR).predictions
    directions = forecasts.predict_direction(make_df(spark, bars), NEW_YEAR).predictions
    joined_df = volumes.join(directions, "window_no")
    assert (
        rows_of(joined_df, "window_no", "actual_volume", "naive_volume", "went_up")
        == expected
    )


@pytest.mark.parametrize(
    "learn", [forecasts.forecast_volume, forecasts.predict_direction]
)
def test_forecast_has_no_lookahead_bias(spark, learn):
    start = datetime(2024, 12, 31, 18)
    history = generate_random_walk("A", 400, start=start)

    def get_predictions(seed):
        bars = history + generate_random_walk(
            "A", 50, seed, start + timedelta(minutes=400)
        )
        rows = rows_of(
            learn(make_df(spark, assign_seq(bars)), NEW_YEAR).predictions.filter(
                "window_no <= 68"
            )
        )
        return [row[-1] for row in rows]

    first = get_predictions(1)
    second = get_predictions(2)
    assert len(set(first)) == 8
    assert first == pytest.approx(second)


def test_sector_suggestions_use_prices_and_ignore_own_label(spark):
    rng = np.random.default_rng(3)
    sector_names = ["Food", "Tools", "Ships"]
    returns = rng.normal(0, 0.001, (200, 18)) + np.tile(
        rng.normal(0, 0.001, (200, 3)), 6
    )
    bars = make_bars_from_returns(
        returns + rng.normal(0, 0.002, (200, 1))
    ) + generate_random_walk("BRIEF", 100)
    sector_labels = {n: sector_names[n % 3] for n in range(17)} | {
        0: "Ships",
        1: "All alone",
    }
    stocks_df = make_df(
        spark,
        [stock(n, f"T{n}", sector=sector) for n, sector in sector_labels.items()],
        schemas.STOCKS,
    )
    assert rows_of(
        sectors.suggest_sectors(make_df(spark, assign_seq(bars)), stocks_df)
    ) == in_order(
        (f"T{n}", 199, sector_labels.get(n, "UNKNOWN"), sector_names[n % 3])
        for n in range(18)
    )


def test_suggests_sector_of_another_ticker_when_no_minutes_overlap(spark):
    bars_df = make_df(
        spark, assign_seq([*generate_random_walk("A", 120), bar("B", -MINUTES_PER_DAY)])
    )
    stocks = [
        stock(1, "A", sector="Food"),
        stock(2, "B", sector="Ship's"),
        stock(3, "IDLE", sector="Tools"),
    ]
    for known_stocks, expected_sector in [(stocks, "Ship's"), (stocks[::2], None)]:
        suggestions_df = sectors.suggest_sectors(
            bars_df, make_df(spark, known_stocks, schemas.STOCKS)
        )
        assert suggestions_df.first().suggested_sector == expected_sector


def test_volatile_period_is_labeled_stressed_but_daily_opening_spike_is_not(spark):
    rng = np.random.default_rng(4)
    minutes = np.array(
        [day * MINUTES_PER_DAY + minute for day in range(5) for minute in range(120)]
    )
    is_volatile = (minutes >= 2 * MINUTES_PER_DAY + 40) & (
        minutes < 2 * MINUTES_PER_DAY + 120
    )
    scale = (
        np.where(is_volatile, 3, 1) * np.where(minutes % MINUTES_PER_DAY < 15, 2.5, 1)
    )[:, np.newaxis]
    bars = make_bars_from_returns(
        rng.normal(0, 0.001, (600, 12)) * scale,
        minutes,
        rng.integers(200, 400, (600, 12)) * scale,
    )
    labels = rows_of(
        regimes.detect_market_regimes(make_df(spark, assign_seq(bars))),
        "minute_ts",
        "regime = 'stressed'",
    )
    assert (
        np.mean(np.array([is_stressed for _, is_stressed in labels]) == is_volatile)
        > 0.98
    )


def test_windows_with_price_outlier_are_flagged_for_review(spark):
    bars = [row for n in range(5) for row in generate_random_walk(f"T{n}", 500)]
    bars[299]["close_price"] *= 10
    scores = anomalies.score_windows(
        anomalies.compute_window_features(make_df(spark, assign_seq(bars)))
    ).collect()
    assert len(scores) == 5 * 88
    flagged = {(row.ticker, row.window_no) for row in scores if row.needs_review}
    assert flagged == {("T0", window_no) for window_no in range(48, 54)}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
@pytest.mark.parametrize(
    "tables", [generate_edge_case_tables(), {}], ids=["awkward", "empty"]
)
def test_results_are_finite_on_edge_case_input(spark, tmp_path, job, tables):
    rows = job(spark, write_dataset(tmp_path, **tables)).collect()
    assert bool(rows) == bool(tables)
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert not any(value is None for row in rows for value in row)
