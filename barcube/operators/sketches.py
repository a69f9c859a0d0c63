"""Approximate aggregations using mergeable sketches: distinct tickers, quantiles and heavy hitters."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barcube.functions.clock import trade_date, trading_session
from barcube.functions.columns import aliased_columns, summarize
from barcube.operators.bars import filter_usable_bars
from barcube.operators.joins import lookup
from barcube.operators.stocks import with_attributes_skew_safe, with_attributes
from barcube.settings import TradingHours
from barcube.sources.scratch import materialize


def ticker_sketches(
    bars: DataFrame, stocks: DataFrame, log_buckets: int = 14
) -> DataFrame:
    """Return the bar count and a HyperLogLog sketch of the tickers per sector and date.

    The default `log_buckets` gives a standard error of 0.8 percent.
    """
    daily_counts = summarize(
        filter_usable_bars(bars),
        ["ticker", f"{trade_date('ts')} AS trade_date"],
        bar_count="count(*)",
    )
    return summarize(
        with_attributes(daily_counts, stocks, "sector"),
        ["sector", "trade_date"],
        bar_count="sum(bar_count)",
        tickers=f"hll_sketch_agg(ticker, {log_buckets})",
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct tickers per sector and date, per sector, per date, and overall."""
    level_sql = "element_at(array('sector_day', 'sector', 'day', 'all'), int(grouping_id()) + 1)"
    rolled_up = sketches.cube("sector", "trade_date").agg(
        *aliased_columns(
            grouping_level=level_sql,
            bar_count="sum(bar_count)",
            ticker_estimate="hll_sketch_estimate(hll_union_agg(tickers))",
        )
    )
    return rolled_up.selectExpr(
        "grouping_level", "sector", "trade_date", "bar_count", "ticker_estimate"
    )


def estimate_volume_quantiles(
    bars: DataFrame,
    stocks: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
    hours: TradingHours = TradingHours(),
) -> DataFrame:
    """Estimate volume `percentiles` per sector and trading session, with ranks accurate to `rank_error`."""
    fractions = ", ".join(str(percentile / 100) for percentile in percentiles)
    session_stats = summarize(
        with_attributes_skew_safe(filter_usable_bars(bars), stocks, "sector"),
        ["sector", f"{trading_session('ts', hours)} AS trading_session"],
        bar_count="count(*)",
        volumes=f"approx_percentile(volume, array({fractions}), {math.ceil(1 / rank_error)})",
    )
    quantile_exprs = [
        f"volumes[{i}] AS volume_p{percentile}"
        for i, percentile in enumerate(percentiles)
    ]
    return session_stats.selectExpr(
        "sector", "trading_session", "bar_count", *quantile_exprs
    )


def find_heavy_hitters(
    bars: DataFrame, min_share: float = 0.01, max_error: float = 0.0025
) -> DataFrame:
    """Find all tickers with at least `min_share` of each date's positive volume.

    False positives are possible, but none has a share below `min_share - max_error`.
    Each task keeps a Misra-Gries summary of 1 / `max_error` counters per date. Volume is never
    overestimated, and is underestimated by at most `max_error` of the day's volume.
    """
    max_counters = math.ceil(1 / max_error)
    keys = ["trade_date", "ticker"]
    schema = pa.schema(
        {"trade_date": pa.date32(), "ticker": pa.string(), "volume": pa.int64()}
    )

    def sum_volumes(tables: list[pa.Table], group_keys: list[str]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by(group_keys, use_threads=False)
            .aggregate([("volume", "sum")])
        )
        return sums.select([*group_keys, "volume_sum"]).rename_columns(
            [*group_keys, "volume"]
        )

    def prune_counters(counters: pa.Table) -> pa.Table:
        """Decrement each date's counters by the largest outside the top `max_counters`, keeping positive ones."""
        counters = counters.sort_by(
            [("trade_date", "ascending"), ("volume", "descending")]
        )
        dates = counters["trade_date"].to_numpy()
        volumes = counters["volume"].to_numpy()
        cutoff_idx = np.searchsorted(dates, dates) + max_counters
        end_idx = np.searchsorted(dates, dates, "right")
        decremented = volumes - np.where(
            cutoff_idx < end_idx, volumes.take(cutoff_idx, mode="clip"), 0
        )
        return (
            counters.select(keys)
            .append_column("volume", pa.array(decremented))
            .filter(decremented > 0)
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield the partition's counters, then its exact volume per date as rows with a null ticker."""
        counters = schema.empty_table()
        totals = schema.empty_table().drop_columns("ticker")
        for batch in batches:
            batch_table = pa.table(batch).cast(schema)
            counters = prune_counters(sum_volumes([counters, batch_table], keys))
            totals = sum_volumes(
                [totals, batch_table.drop_columns("ticker")], ["trade_date"]
            )
        yield from counters.to_batches()
        yield from totals.add_column(
            1, "ticker", pa.nulls(len(totals), pa.string())
        ).to_batches()

    traded_bars = filter_usable_bars(bars).filter("volume > 0")
    traded_bars = traded_bars.selectExpr(
        f"{trade_date('ts')} AS trade_date", "ticker", "volume"
    )
    summaries = traded_bars.mapInArrow(
        summarize_partition, "trade_date date, ticker string, volume long"
    )
    merged = materialize(summarize(summaries, keys, volume_estimate="sum(volume)"))
    daily_totals = merged.filter("ticker IS NULL").selectExpr(
        "trade_date", "volume_estimate AS day_volume"
    )
    candidates = lookup(
        merged.filter("ticker IS NOT NULL"), daily_totals, ["trade_date"]
    )
    heavy_hitters = candidates.filter(
        f"volume_estimate >= {min_share - max_error!r}D * day_volume"
    )
    return heavy_hitters.selectExpr(*keys, "day_volume", "volume_estimate")
