import re
from decimal import Decimal

import pytest

from barcube.operators.indicators import (
    compute_indicators_per_price,
    compute_bar_measures,
)
from barcube.operators.quality import conform_measures
from barcube.schemas import MEASURES
from barcube.settings import IndicatorPeriods
from tests import brute_force
from tests.awkward_data import generate_edge_case_bars
from tests.building import assign_seq, bar, make_df, generate_random_walk
from tests.comparing import rows_of

MINUTES_PER_DAY = 24 * 60


def measured(spark, bars, *columns, periods=IndicatorPeriods()):
    rows = rows_of(
        compute_bar_measures(make_df(spark, assign_seq(bars)), periods), "seq", *columns
    )
    return [tuple(map(float, row[1:])) for row in rows]


def test_measures_match_hand_calculated_values(spark):
    bars = [
        bar("A", 0, 10.0, 100, high=10.5, low=9.5),
        bar("A", 1, 11.0, 200, high=11.5, low=10.0),
        bar("A", 2, 9.9, 300, high=11.0, low=9.5),
        bar("A", MINUTES_PER_DAY, 9.9, 0, high=10.2, low=9.8),
        bar("A", MINUTES_PER_DAY + 1, 12.0, 400, high=12.5, low=9.9),
    ]
    assert measured(spark, bars, *MEASURES) == [
        (0, 1.0, 1000, 10.0, 10.0, 10.0, 100),
        (0.1, 1.5, 2200, 10.5556, 10.5, 10.2, 100),
        (-0.1, 1.5, 2970, 10.3444, 10.3, 10.14, 50),
        (0, 0.4, 0, 9.9, 10.2, 10.092, 50),
        (0.212121, 2.6, 4800, 11.4667, 10.56, 10.4736, 75.735),
    ]


def test_indicators_per_price_column_match_hand_calculated_values(spark):
    bars = [bar("A", 0, 10, 100, high=20, low=8), bar("A", 1, 10, 300, high=10, low=10)]
    bars = assign_seq(
        [*bars, {**bar("A", 2, 12, 100, high=25, low=5), "open_price": Decimal(6)}]
    )
    last_bar_df = compute_indicators_per_price(make_df(spark, bars)).filter(
        f"seq = {bars[-1]['seq']}"
    )
    assert [
        (row[0], *map(float, row[1:]))
        for row in rows_of(last_bar_df, "price_column", *MEASURES[3:])
    ] == [
        ("close_price", 10.4, 10.6667, 10.4, 100),
        ("high_price", 15, 18.3333, 19.4, 75),
        ("low_price", 8.6, 7.6667, 7.72, 33.333),
        ("open_price", 9.2, 8.6667, 9.2, 0),
    ]


@pytest.mark.usefixtures("either_way")
def test_long_rsi_period_avoids_sliding_frame_and_stays_exact_after_extreme_returns(
    spark,
):
    # Returns of 10^12 are followed by returns of 10^-12, then by zero returns.
    extreme_closes = [
        0.0001,
        *(99_999_999 + 0.0001 * (n * n % 7) for n in range(70)),
        *[5] * 50,
    ]
    bars = assign_seq(
        [
            *generate_random_walk("A", 250),
            *(bar("A", 300 + n, close) for n, close in enumerate(extreme_closes)),
        ]
    )
    result_df = compute_bar_measures(
        make_df(spark, bars), IndicatorPeriods(rsi=40)
    ).select("seq", "rsi_14")
    assert rows_of(result_df) == [
        (row[0], row[-1])
        for row in brute_force.compute_all_measures(bars, IndicatorPeriods(rsi=40))
    ]
    assert not re.search(
        r"RowFrame, -\d+, currentrow",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_exact_halves_round_away_from_zero(spark):
    closes = {
        "UP": [200, 200.0001],
        "DOWN": [200, 199.9999],
        "BELOW": [-200, -200.0001],
    }
    bars = [
        bar(ticker, n, close)
        for ticker, pair in closes.items()
        for n, close in enumerate(pair)
    ]
    assert measured(spark, bars, "bar_return", "sma_20", "vwap")[1::2] == [
        (0.000001, 200.0001, 200.0001),
        (-0.000001, 200.0, 200.0),
        (0.000001, -200.0001, -200.0001),
    ]


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize(
    "periods",
    [IndicatorPeriods(), IndicatorPeriods(3, 2, 40), IndicatorPeriods(1, 1, 1)],
)
def test_measures_match_exact_arithmetic(spark, periods):
    bars = generate_edge_case_bars(seed=3)
    actual = rows_of(
        compute_bar_measures(make_df(spark, bars), periods), "seq", *MEASURES
    )
    assert actual == brute_force.compute_all_measures(bars, periods)


@pytest.mark.usefixtures("either_way")
def test_ema_of_long_series_decays_price_outlier_correctly(spark):
    bars = generate_random_walk("A", 1255)
    bars[944]["close_price"] = Decimal("99999999")
    bars = assign_seq(bars)
    expected = [
        (row[0], row[1 + MEASURES.index("ema_9")])
        for row in brute_force.compute_all_measures(bars)
    ]
    assert (
        rows_of(compute_bar_measures(make_df(spark, bars)), "seq", "ema_9") == expected
    )


@pytest.mark.usefixtures("either_way")
def test_slow_ema_propagates_first_close_across_all_blocks(spark):
    bars = [bar("A", minute, 0 if minute else 1_000_000) for minute in range(600)]
    actual = measured(spark, bars, "ema_9", periods=IndicatorPeriods(ema=100_000))
    assert [ema for (ema,) in actual] == pytest.approx(
        [1e6 * (99_999 / 100_001) ** n for n in range(600)], abs=1e-4
    )


def test_each_indicator_uses_its_configured_price_column(spark):
    bars = [
        bar("A", 0, 10, 100, high=14, low=8),
        bar("A", 1, 12, 300, high=13, low=3) | {"open_price": Decimal(9)},
    ]
    periods = IndicatorPeriods(
        sma_price="high_price",
        ema_price="low_price",
        rsi_price="open_price",
        vwap_price="close_price",
    )
    actual = measured(
        spark, bars, "sma_20", "ema_9", "rsi_14", "vwap", "bar_return", periods=periods
    )
    assert actual == [(14, 8, 100, 10, 0), (13.5, 7, 0, 11.5, 0.2)]
    with pytest.raises(ValueError, match="prices must be among"):
        IndicatorPeriods(sma_price="volume")


def test_overflow_is_reported_without_raising(spark):
    max_long = 2**63 - 1
    bars = assign_seq(
        [
            bar("A", 0, 99999999, max_long),
            bar("A", 1, 99999999, max_long),
            bar("B", 0, 99999999, max_long),
            bar("B", 1, 0.0001, 1 - max_long),
            bar("B", 2, -99999999.9999, 0, high=99999999),
        ]
    )
    validation_results = rows_of(
        conform_measures(compute_bar_measures(make_df(spark, bars))),
        "seq",
        "failed_columns",
    )
    assert [failed_columns for _, failed_columns in validation_results] == [
        ["dollar_volume"],
        ["dollar_volume"],
        ["dollar_volume"],
        ["vwap"],
        ["bar_return", "bar_range", "vwap"],
    ]


def test_periods_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        IndicatorPeriods(rsi=0)
