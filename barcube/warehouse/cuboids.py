"""Materialized cuboids, stored in one table partitioned by cuboid so that each can be read independently.

With `allow_backfill` or `follow_stocks`, the warehouse also stores per-ticker totals. These allow totals to be
corrected and moved between groups without reading facts, even after retention has removed them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barcube.functions.columns import derive, summarize
from barcube.operators.joins import with_join_hint
from barcube.operators.lattice import (
    FACT_TOTAL_AGGREGATES,
    DIMENSIONS,
    cube_totals,
    merge_lattices,
)
from barcube.operators.stocks import with_attributes
from barcube.sources.buckets import TableBuckets
from barcube.sources.scratch import materialize
from barcube.sources.store import Snapshot, Transaction
from barcube.warehouse.tables import CUBOIDS, TICKER_TOTALS


def read_lattice(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(CUBOIDS).drop("bucket")


def add_to_cuboids(transaction: Transaction, delta: DataFrame) -> int:
    """Merge the `delta` lattice of new windows into the affected buckets without reading earlier facts."""
    is_initial_load = not transaction.partitions(CUBOIDS)
    delta = delta if is_initial_load else materialize(delta)
    buckets = _get_cuboid_buckets(transaction, delta)
    return buckets.replace(
        delta if is_initial_load else merge_lattices(buckets.with_stored(delta))
    )


def add_to_ticker_totals(
    transaction: Transaction, tickers: DataFrame, totals: DataFrame
) -> None:
    """Add the `totals` of new windows to the stored totals for `tickers`."""
    buckets = TableBuckets(transaction, TICKER_TOTALS, tickers)
    buckets.replace(_aggregate_ticker_totals(buckets.with_stored(totals)))


def replace_ticker_totals(
    transaction: Transaction, tickers: DataFrame, totals: DataFrame
) -> None:
    """Overwrite the stored totals for `tickers` with `totals`, and recompute their old and new groups.

    A max timestamp can't be retracted, so those groups are re-aggregated from the per-ticker totals.
    """
    buckets = TableBuckets(transaction, TICKER_TOTALS, tickers)
    old_totals, unaffected_totals = (
        buckets.read().join(tickers, "ticker", how) for how in ("semi", "anti")
    )
    buckets.replace(_aggregate_ticker_totals(totals.unionByName(unaffected_totals)))
    _replace_groups(
        transaction,
        cube_totals(totals.unionByName(old_totals)),
        cube_totals(transaction.read(TICKER_TOTALS)),
    )


def restate_cuboids(transaction: Transaction, stocks: DataFrame) -> int:
    """Regroup totals by the current attributes in `stocks`, and return the number of tickers reassigned.

    Groups with no remaining tickers are deleted. If no ticker changes group, nothing is written.
    """
    if not transaction.partitions(CUBOIDS):
        return 0
    if not transaction.partitions(TICKER_TOTALS):
        raise ValueError(
            "cuboids can only be restated if they were loaded with follow_stocks or allow_backfill"
        )
    group_key = f"struct({', '.join(DIMENSIONS)})"
    stored_groups = transaction.read(TICKER_TOTALS).selectExpr(
        "ticker", f"{group_key} AS was"
    )
    stale_rows = with_attributes(stored_groups, stocks, *DIMENSIONS).filter(
        f"NOT was <=> {group_key}"
    )
    tickers = with_join_hint(stale_rows.select("ticker").distinct())
    if moved_count := tickers.count():
        stored_totals = (
            TableBuckets(transaction, TICKER_TOTALS, tickers)
            .read()
            .join(tickers, "ticker", "semi")
        )
        totals = with_attributes(
            summarize(stored_totals, ["ticker"], **FACT_TOTAL_AGGREGATES),
            stocks,
            *DIMENSIONS,
        )
        replace_ticker_totals(transaction, tickers, materialize(totals))
    return moved_count


def _aggregate_ticker_totals(totals: DataFrame) -> DataFrame:
    """Aggregate to the grain of `TICKER_TOTALS`: one row per ticker and combination of dimension values."""
    return summarize(totals, ["ticker", *DIMENSIONS], **FACT_TOTAL_AGGREGATES)


def _replace_groups(
    transaction: Transaction, changed_groups: DataFrame, lattice: DataFrame
) -> int:
    """Replace `changed_groups` with their rows in `lattice`, if any, rewriting only their buckets."""
    group_key = f"struct(cuboid, {', '.join(DIMENSIONS)})"
    changed_groups = materialize(
        derive(changed_groups.select("cuboid", *DIMENSIONS), group=group_key)
    )
    buckets = _get_cuboid_buckets(transaction, changed_groups)
    stored, recomputed = (
        derive(df, group=group_key) for df in (buckets.read(), lattice)
    )
    merged = recomputed.join(changed_groups, "group", "semi").unionByName(
        stored.join(changed_groups, "group", "anti")
    )
    return buckets.replace(merged.drop("group"))


def _get_cuboid_buckets(transaction: Transaction, groups: DataFrame) -> TableBuckets:
    return TableBuckets(
        transaction,
        CUBOIDS,
        groups,
        key=f"xxhash64({', '.join(DIMENSIONS)})",
        within="cuboid",
    )
