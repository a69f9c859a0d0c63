"""Cross-ticker analytics jobs: top movers, breadth, risk, correlations and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barcube.operators import boards, market, peers, signals, sketches
from barcube.sources.dataset import read_table, read_tables
from barcube.sources.store import TableStore

TICKER_SKETCHES = "ticker_sketches"


def top_movers_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers per sector and day."""
    return boards.rank_top_movers(
        *read_tables(spark, data_dir, "bars", "stored_stocks")
    )


def sector_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickers that are advancing, declining or past an indicator threshold, per sector and minute."""
    return market.compute_sector_breadth(
        *read_tables(spark, data_dir, "bars", "stored_stocks")
    )


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's volume distribution by minute of day."""
    return boards.aggregate_volume_by_minute(
        *read_tables(spark, data_dir, "bars", "stored_stocks")
    )


def daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility, maximum drawdown and overnight gap per ticker and day."""
    return signals.compute_daily_risk(read_table(spark, data_dir, "bars"))


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted price index per sector and minute."""
    return market.compute_sector_index(
        *read_tables(spark, data_dir, "bars", "stored_stocks")
    )


def ticker_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta against the rest of the market from minute returns."""
    return market.compute_ticker_betas(read_table(spark, data_dir, "bars"))


def industry_peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's top three industry peers by correlation of minute returns."""
    return peers.find_closest_peers(
        *read_tables(spark, data_dir, "bars", "stored_stocks")
    )


def approx_distinct_tickers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write ticker sketches per sector and day, then roll them up into approximate distinct counts."""
    daily_sketches = sketches.ticker_sketches(
        *read_tables(spark, data_dir, "bars", "stored_stocks")
    )
    store = TableStore.at(spark, out)
    store.apply(lambda tx: tx.replace(TICKER_SKETCHES, daily_sketches))
    return sketches.roll_up_sketches(store.read(TICKER_SKETCHES))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bar volume quantiles per sector and trading session, for setting alert thresholds."""
    return sketches.estimate_volume_quantiles(
        *read_tables(spark, data_dir, "bars", "stored_stocks")
    )


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: tickers with roughly 1% or more of each day's volume."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "bars"))
