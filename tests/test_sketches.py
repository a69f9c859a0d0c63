"""Approximate aggregates stay within their documented error bounds."""

import random
from collections import Counter, defaultdict

import pytest

from barcube.plans import market
from tests import brute_force
from tests.awkward_data import generate_edge_case_bars
from tests.building import assign_seq, bar, stock, write_dataset

TICKER_COUNT = 3000
LEVELS = ["sector_day", "sector", "day", "all"]


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    """Write a skewed dataset with thousands of tickers and return its directory and valid bars."""
    rng = random.Random(0)
    ticker_ids = [
        rng.randrange(TICKER_COUNT) if n % 2 else int(rng.paretovariate(0.6))
        for n in range(30_000)
    ]
    bars = [
        bar(f"T{ticker_id}", rng.randrange(2000), volume=rng.randint(-5, 5000))
        for ticker_id in ticker_ids
    ]
    bars = assign_seq(
        bars + [row for row in generate_edge_case_bars() if row["ticker"] != "HUGE"]
    )
    stocks = [
        stock(n, f"T{n}", sector=["Tools", "Food", None][n % 3])
        for n in range(TICKER_COUNT)
    ]
    sectors = {row["ticker"]: row["sector"] for row in stocks}
    valid_bars = [
        {**row, "sector": sectors.get(ticker) or "UNKNOWN", "day": row["ts"].date()}
        for ticker, series in brute_force.group_by_ticker(bars).items()
        for row in series
    ]
    return (
        write_dataset(
            tmp_path_factory.mktemp("crowd"), bars=bars, stored_stocks=stocks
        ),
        valid_bars,
    )


def test_distinct_tickers(spark, crowd):
    data_dir, bars = crowd
    groups = defaultdict(list)
    for row in bars:
        sector, day = row["sector"], row["day"]
        for group in zip(LEVELS, [sector, sector, None, None], [day, None, day, None]):
            groups[group].append(row["ticker"])

    estimates = {
        row[:3]: row
        for row in market.approx_distinct_tickers(spark, data_dir).collect()
    }
    assert estimates.keys() == groups.keys()
    for group, tickers in groups.items():
        assert estimates[group].bar_count == len(tickers)
        assert estimates[group].ticker_estimate == pytest.approx(
            len(set(tickers)), rel=0.03
        )


def test_volume_quantiles(spark, crowd):
    data_dir, bars = crowd
    groups = defaultdict(list)
    for row in bars:
        session_index = sum(
            row["ts"].strftime("%H:%M") >= bound
            for bound in ("09:30", "15:50", "16:00")
        )
        groups[row["sector"], ["PRE", "OPEN", "CLOSE", "AFTER"][session_index]].append(
            row["volume"]
        )

    estimates = {
        row[:2]: row
        for row in market.approx_volume_quantiles(spark, data_dir).collect()
    }
    assert estimates.keys() == groups.keys()
    for group, volumes in groups.items():
        assert estimates[group].bar_count == len(volumes)
        for percentile in (50, 90, 99):
            estimate = estimates[group][f"volume_p{percentile}"]
            ranks = [
                n for n, volume in enumerate(sorted(volumes), 1) if volume == estimate
            ]
            assert (
                min(abs(n - percentile / 100 * len(volumes)) for n in ranks)
                <= 0.002 * len(volumes) + 1
            )


def test_heavy_hitter_tickers(spark, set_conf, crowd):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 1500)
    data_dir, bars = crowd
    daily_totals, volumes = Counter(), Counter()
    for row in bars:
        daily_totals[row["day"]] += max(row["volume"], 0)
        volumes[row["day"], row["ticker"]] += max(row["volume"], 0)

    estimates = {
        row[:2]: row for row in market.approx_heavy_tickers(spark, data_dir).collect()
    }
    assert estimates.keys() >= {
        key for key, volume in volumes.items() if volume >= 0.01 * daily_totals[key[0]]
    }
    for key, row in estimates.items():
        assert row.day_volume == daily_totals[row.trade_date]
        assert volumes[key] >= 0.0075 * row.day_volume
        assert 0 <= volumes[key] - row.volume_estimate <= 0.0025 * row.day_volume
    assert any(row.volume_estimate < volumes[key] for key, row in estimates.items())
