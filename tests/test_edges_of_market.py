"""Edge-case tests for market statistics, with hand-computed expected values."""

from pytest import approx

from barcube.plans import market
from tests.building import bar, to_price, stock
from tests.comparing import rows_of

MINUTES_PER_DAY = 24 * 60


def make_bar_pairs_from_returns(ticker, pct_returns):
    """Build two consecutive minute bars for each percentage return, with a gap after each pair."""
    return [
        bar(ticker, 3 * n + offset, 100 + offset * pct)
        for n, pct in enumerate(pct_returns)
        for offset in (0, 1)
    ]


def test_top_five_movers_are_ranked_by_magnitude_then_ticker(run):
    closes = {
        "F": 12,
        "E": 11,
        "D": 11,
        "C": 11,
        "B": 11,
        "A": 11,
        "FLAT": 10,
        "DIP": 9,
        "FALL": 5,
    }
    bars = [
        row
        for ticker, close in closes.items()
        for row in (bar(ticker, 0), bar(ticker, 3 * MINUTES_PER_DAY, close))
    ]
    movers_df = run(
        market.top_movers_by_sector,
        [*bars, bar("ZERO", 0, 0), bar("ZERO", MINUTES_PER_DAY, 50)],
    )
    assert rows_of(movers_df, "side", "rank_no", "ticker") == [
        *(("gainer", rank, ticker) for rank, ticker in enumerate("FABCD", 1)),
        *[("loser", 1, "FALL"), ("loser", 2, "DIP")],
    ]


def test_sector_breadth_uses_last_bar_per_minute_and_strict_comparisons(run):
    closes = {
        "FLAT": [100, 100],
        "SEVENTY": [100, 107, 103.79],
        "THIRTY": [100, 93, 95.79],
        "DOWN": [100, 99],
    }
    bars = [
        bar(ticker, n / 60, close)
        for ticker in closes
        for n, close in enumerate(closes[ticker])
    ]
    assert rows_of(run(market.sector_breadth, bars).drop("sector", "minute_ts")) == [
        (4, 1, 2, 1, 1, 1, 1)
    ]


def test_volume_profile_uses_exact_median_of_positive_volumes_across_dates(run):
    volumes = {-0.5: [1, 2, 7, 10], 0: [0, -5, 10, 20, 50]}
    bars = [
        bar("A", day * MINUTES_PER_DAY + minute, volume=volume)
        for minute in volumes
        for day, volume in enumerate(volumes[minute])
    ]
    assert rows_of(run(market.intraday_volume_profile, bars).drop("sector")) == [
        (-1, 4, 20, 4.5, 0.2, 0.2),
        (0, 3, 80, 20, 0.8, 1),
    ]


def test_daily_risk_skips_invalid_closes_and_resets_each_day(run):
    first_day_bars = [
        bar("A", minute, close) for minute, close in enumerate([100, 140, 0, 98])
    ]
    risk_df = run(
        market.daily_risk,
        [
            *first_day_bars,
            bar("A", 3 * MINUTES_PER_DAY, 10) | {"open_price": to_price(49)},
        ],
    )
    assert rows_of(risk_df.drop("ticker", "trade_date")) == [
        (1, 0, 0, -0.5),
        (3, approx(0.5), approx(0.3), None),
    ]


def test_sector_index_uses_consecutive_minute_returns_up_to_ten_percent(run):
    index_df = run(
        market.sector_index,
        make_bar_pairs_from_returns("A", [10, -10])
        + make_bar_pairs_from_returns("B", [0, 10.0001]),
    )
    actual = [
        row[1:] for row in rows_of(index_df, "minute_ts", "ticker_count", "index_level")
    ]
    assert actual == [(2, approx(105)), (1, approx(94.5))]


def test_beta_requires_thirty_observations_and_excludes_ticker_from_market_return(run):
    returns = [1, -1] * 15
    assert rows_of(
        run(
            market.ticker_beta,
            make_bar_pairs_from_returns("A", returns)
            + make_bar_pairs_from_returns("B", [*(-2 * pct for pct in returns), 5]),
        )
    ) == [
        ("A", 30, approx(-0.5), approx(-1)),
        ("B", 30, approx(-2), approx(-1)),
    ]
    flat_market_bars = (
        make_bar_pairs_from_returns("A", returns)
        + make_bar_pairs_from_returns("STILL", [0] * 30)
        + make_bar_pairs_from_returns("SHORT", [0] * 29)
    )
    assert rows_of(run(market.ticker_beta, flat_market_bars)) == [
        ("A", 30, None, None),
        ("STILL", 30, 0, None),
    ]


def test_peers_require_sixty_overlapping_minutes_and_break_ties_by_ticker(run):
    returns = [1, -1, 2] * 20
    returns_by_ticker = {ticker: returns for ticker in ("A", "TWIN2", "TWIN1", "OTHER")}
    returns_by_ticker |= {
        "OPPOSITE": [-pct for pct in returns],
        "SHORT": returns[:59],
        "STILL": [3] * 60,
    }
    stocks = [
        stock(key, ticker, industry="Saws" if ticker == "OTHER" else "Hammers")
        for key, ticker in enumerate(returns_by_ticker)
    ]
    bars = [
        row
        for ticker in returns_by_ticker
        for row in make_bar_pairs_from_returns(ticker, returns_by_ticker[ticker])
    ]
    peers_df = run(
        market.industry_peer_correlations, bars, stored_stocks=stocks
    ).filter("ticker = 'A'")
    assert rows_of(
        peers_df, "rank_no", "peer_ticker", "minute_count", "correlation"
    ) == [
        (1, "TWIN1", 60, approx(1)),
        (2, "TWIN2", 60, approx(1)),
        (3, "OPPOSITE", 60, approx(-1)),
    ]
