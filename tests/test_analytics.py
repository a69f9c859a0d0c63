"""Tests comparing the iterative, tiled and configurable operators with brute-force results."""

import random
import statistics
from datetime import time

import pytest

from barcube import schemas
from barcube.operators.calendar import build_time_dimension
from barcube.operators.families import find_company_families
from barcube.operators.outliers import detect_return_outliers
from barcube.operators.peers import find_closest_peers
from barcube.operators.rollups import Aggregation, aggregate_facts
from barcube.plans.market_sql import CLOSEST_PEERS
from barcube.settings import TradingHours
from tests import brute_force
from tests.building import (
    assign_seq,
    bar,
    make_df,
    generate_random_walk,
    stock,
    write_dataset,
)
from tests.comparing import assert_same_table, in_order, rows_of, run_sql


def test_company_families_handle_long_chains_and_widely_shared_names(spark):
    chain = [f"C{n:03d}" for n in range(300)]
    random.Random(0).shuffle(chain)
    names = [
        (ticker, f"name {index + offset}")
        for index, ticker in enumerate(chain)
        for offset in (0, 1)
    ]
    names += [(f"h{n} ", " Crowded\t") for n in range(100, 200)]
    names += [("LONE", None), ("BLANK", " "), ("VOID", ""), ("CASE", "crowded")]
    names += [(" ", "name 1"), (None, "Crowded")]
    assert rows_of(
        find_company_families(
            make_df(spark, names, "ticker string, company_name string")
        )
    ) == in_order(
        [
            *((ticker, "C000", 300) for ticker in chain),
            *((f"H{n}", "H100", 100) for n in range(100, 200)),
            *((ticker, ticker, 1) for ticker in ("LONE", "BLANK", "VOID", "CASE")),
        ]
    )


@pytest.mark.parametrize("tile_tickers", [2, 5, 512])
def test_closest_peers_are_independent_of_tile_size(spark, tmp_path, tile_tickers):
    rng = random.Random(1)
    bars = [
        row
        for n in range(12)
        for row in generate_random_walk(f"T{n}", 100)
        if rng.random() < 0.9
    ]
    bars += [
        {**row, "ticker": ticker}
        for ticker in ("TWIN1", "TWIN2")
        for row in bars
        if row["ticker"] == "T0"
    ]
    bars += [bar("FLAT", n) for n in range(100)]
    # Every STEADY return that passes filtering is exactly 5%.
    bars += [
        bar("STEADY", n, 100 + 5 * (n % 3)) for n in range(300) if n % 3 < 2
    ] + generate_random_walk("LONG", 300)
    bars = assign_seq(bars)
    stocks = [
        stock(key, ticker)
        for key, ticker in enumerate(sorted({row["ticker"] for row in bars}))
    ]

    peers_df = find_closest_peers(
        make_df(spark, bars),
        make_df(spark, stocks, schemas.STOCKS),
        tile_tickers=tile_tickers,
    )
    expected = run_sql(
        CLOSEST_PEERS, write_dataset(tmp_path, bars=bars, stored_stocks=stocks)
    )
    assert expected.num_rows > 30
    assert_same_table(peers_df.toArrow(), expected)


@pytest.mark.usefixtures("either_way")
def test_large_outliers_do_not_mask_smaller_ones(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    bars = (
        generate_random_walk("A", 400)
        + generate_random_walk("B", 40)
        + [bar("FLAT", n) for n in range(80)]
    )
    for index, factor in [(50, 1000), (150, 10), (250, 2), (420, 3)]:
        bars[index]["close_price"] *= factor
    bars = assign_seq(bars)

    expected = []
    for series in brute_force.group_by_ticker(bars).values():
        remaining_returns = {
            row["seq"]: float(row["close_price"] / prev_row["close_price"] - 1)
            for prev_row, row in zip([series[0], *series], series)
        }
        for round_no in range(1, len(series)):
            mean, threshold = statistics.fmean(
                remaining_returns.values()
            ), 4.5 * statistics.pstdev(remaining_returns.values())
            expected += [
                (seq, round_no)
                for seq, value in remaining_returns.items()
                if abs(value - mean) > threshold
            ]
            remaining_returns = {
                seq: value
                for seq, value in remaining_returns.items()
                if abs(value - mean) <= threshold
            }
    assert max(round_no for _, round_no in expected) >= 3
    assert rows_of(
        detect_return_outliers(make_df(spark, bars)), "seq", "round_no"
    ) == sorted(expected)


def test_custom_aggregations_count_each_bar_once_per_window(spark):
    bars_df = make_df(spark, assign_seq(bar("A", n, volume=n + 1) for n in range(70)))
    stocks_df = make_df(spark, [], schemas.STOCKS)
    aggregations = [
        Aggregation("volume", func) for func in ("avg", "min", "max", "sum", "sum")
    ]
    aggregations.append(Aggregation("trade_count", "count"))
    totals_df = aggregate_facts(
        bars_df, stocks_df, aggregations, attributes=["company_name"]
    ).drop("trade_date")
    assert rows_of(totals_df) == [("A", "OPEN", 53.0, 36, 70, 3180, 0)]
    with pytest.raises(ValueError, match="unknown aggregation"):
        aggregate_facts(bars_df, stocks_df, [Aggregation("volume", "median")])


def test_trading_session_boundaries(spark):
    bars_df = make_df(
        spark, assign_seq(bar(None, minute) for minute in (-1, 0, 379, 380, 389, 390))
    )
    assert rows_of(
        build_time_dimension(bars_df),
        "minute_of_day",
        "trading_session",
        "is_market_open",
    ) == [
        (-1, "PRE", False),
        (0, "OPEN", True),
        (379, "OPEN", True),
        (380, "CLOSE", True),
        (389, "CLOSE", True),
        (390, "AFTER", False),
    ]
    half_day_df = build_time_dimension(
        bars_df, TradingHours(time(9), time(9, 30), time(13))
    )
    sessions = rows_of(half_day_df, "minute_of_day", "trading_session")
    assert sessions[:3] == [(29, "OPEN"), (30, "CLOSE"), (409, "AFTER")]
    assert rows_of(half_day_df, "day_of_week", "week_of_year", "quarter", "year")[
        0
    ] == ("Monday", 1, 4, 2024)
