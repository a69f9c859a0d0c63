"""Distributed, gapless row numbering.

`row_number` processes an entire group in one task. This module range-partitions the rows instead,
and each task assigns consecutive sort markers. The markers are stable once materialized, so a
row's number is its marker plus a per-partition offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from barcube.functions.columns import derive, summarize
from barcube.operators.joins import MAX_BROADCAST_BYTES, with_join_hint
from barcube.sources.scratch import materialize

# monotonically_increasing_id stores the partition ID above its lowest 33 bits.
_SORT_PARTITION_ID = "shiftright(sort_mark, 33)"


class NumberedRows(NamedTuple):
    rows: DataFrame
    row_count: int


def with_sort_marker(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Sort by `order`, which must have no ties, and add `sort_mark`. Materialize the result before using it."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return derive(sorted_df, sort_mark="monotonically_increasing_id()")


def number_from_sort_markers(
    materialized_df: DataFrame,
    output_col: str,
    after: int = 0,
    sections: Sequence[str] = (),
) -> NumberedRows:
    """Replace materialized sort markers with consecutive row numbers starting at `after + 1`.

    `sections` are leading sort columns whose values may have received their markers in separate writes.
    The offset table has one row per written file, so it is no larger than Spark's own file listing.
    """
    keys = [*sections, "_run"]
    materialized_df = derive(materialized_df, _run=_SORT_PARTITION_ID)
    partition_stats = summarize(
        materialized_df, keys, first_mark="min(sort_mark)", size="count(*)"
    ).toArrow()
    partition_stats = partition_stats.sort_by([(key, "ascending") for key in keys])
    sizes = partition_stats["size"].to_numpy()
    offset_values = (
        after + 1 + sizes.cumsum() - sizes - partition_stats["first_mark"].to_numpy()
    )
    offsets = partition_stats.select(keys).append_column(
        "_shift", pa.array(offset_values, pa.int64())
    )
    join_strategy = "broadcast" if offsets.nbytes <= MAX_BROADCAST_BYTES else "merge"
    joined_df = materialized_df.join(
        materialized_df.sparkSession.createDataFrame(offsets).hint(join_strategy), keys
    )
    numbered_df = derive(joined_df, **{output_col: "sort_mark + _shift"})
    return NumberedRows(
        numbered_df.drop("_run", "_shift", "sort_mark"), int(sizes.sum())
    )


def number_rows(
    df: DataFrame, order: Sequence[str | Column], output_col: str, after: int = 0
) -> NumberedRows:
    """Number all rows by `order`, starting at `after + 1`."""
    return number_from_sort_markers(
        _materialize_with_sort_marker(df, order), output_col, after
    )


def number_within_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a 1-based `row_no` within each group of non-null `keys`, and the group size as `row_total`."""
    materialized_df = derive(
        _materialize_with_sort_marker(df, [*keys, *order]), _run=_SORT_PARTITION_ID
    )
    partition_by = f"PARTITION BY {', '.join(keys)}"
    partition_stats = summarize(
        materialized_df, [*keys, "_run"], first_mark="min(sort_mark)", size="count(*)"
    )
    offsets = partition_stats.selectExpr(
        *keys,
        "_run",
        f"1 + sum(size) OVER ({partition_by} ORDER BY _run) - size - first_mark AS _shift",
        f"sum(size) OVER ({partition_by}) AS row_total",
    )
    joined_df = materialized_df.join(with_join_hint(offsets), [*keys, "_run"])
    return derive(joined_df, row_no="sort_mark + _shift").drop(
        "_run", "_shift", "sort_mark"
    )


def _materialize_with_sort_marker(
    df: DataFrame, order: Sequence[str | Column]
) -> DataFrame:
    """Add sort markers and materialize. Range partitioning reads its input twice, so shuffle first to compute it once."""
    shuffled_df = (
        derive(df, _part="spark_partition_id()")
        .hint("rebalance", "_part")
        .drop("_part")
    )
    return materialize(with_sort_marker(shuffled_df, order))
