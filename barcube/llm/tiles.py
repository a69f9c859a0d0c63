"""Pairwise comparison within groups, using bounded-size tiles to spread a skewed group across tasks.

Each group is split into blocks, and a tile contains one or two blocks. *Passive* members are compared with
every active member but not with each other, so the cost of a group with few active members is linear in its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barcube.functions.columns import derive
from barcube.llm.arrays import run_bounds

_BYTES_PER_RESULT = 1 << 20
_PAIRS_PER_SUBTILE = 1 << 17


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply `compute` to each group like `applyInArrow`, but pack many small groups into each Arrow batch.

    The keys must be non-null integers, and the caller is responsible for bounding the group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, buffered_bytes = [], 0
        for group in _sorted_groups(batches, keys):
            if result := compute(group):
                results.append(result)
                buffered_bytes += 1024 + result.nbytes
            if buffered_bytes >= _BYTES_PER_RESULT:
                yield pa.concat_batches(results)
                results, buffered_bytes = [], 0
        if results:
            yield pa.concat_batches(results)

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


def _sorted_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    group_slices, current_key = [], None
    for batch in batches:
        key_arrays = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(run_bounds(*key_arrays).tolist()):
            key = [key_array[start] for key_array in key_arrays]
            if group_slices and key != current_key:
                yield pa.concat_batches(group_slices)
                group_slices = []
            group_slices.append(batch.slice(start, end - start))
            current_key = key
    if group_slices:
        yield pa.concat_batches(group_slices)


def map_tiles(
    members: DataFrame,
    group: Sequence[str],
    id_col: str,
    block_rows: int,
    compare: Callable[[pa.RecordBatch, slice, slice], pa.RecordBatch | None],
    schema: str,
) -> DataFrame:
    """Call `compare(tile, left, right)` on tiles covering every pair in a group, except passive-passive pairs.

    `members` must have integer `group` keys, an `id_col` column, a boolean `passive` column, and the per-group
    counts `active_rows` and `passive_rows`. `left` and `right` are slices of the tile and may overlap.
    Keeping only row pairs with left < right, as `ordered_pairs` does, yields each pair exactly once.
    """
    fits_one_tile = f"active_rows + passive_rows <= {2 * block_rows}"
    blocks_df = derive(
        members,
        active_blocks=f"IF({fits_one_tile}, 1, int(ceil(active_rows / {block_rows})))",
        passive_blocks=f"IF({fits_one_tile}, 0, int(ceil(passive_rows / {block_rows})))",
    )
    blocks_df = derive(
        blocks_df,
        side=f"""CASE WHEN {fits_one_tile} THEN 0
                      WHEN passive THEN active_blocks + pmod(hash({id_col}), passive_blocks)
                      ELSE pmod(hash({id_col}), active_blocks) END""",
        opposite="explode(sequence(0, active_blocks + IF(passive, 0, passive_blocks) - 1))",
    )
    tiles_df = derive(
        blocks_df, low="least(side, opposite)", high="greatest(side, opposite)"
    )
    tiles_df = tiles_df.drop(
        "active_rows", "passive_rows", "active_blocks", "passive_blocks", "opposite"
    )

    def compare_tile(tile: pa.RecordBatch) -> pa.RecordBatch | None:
        high_block_start = int(
            np.searchsorted(tile["side"].to_numpy(), tile["high"][0].as_py())
        )
        on_diagonal = tile["low"][0] == tile["high"][0]
        left = slice(
            0, tile["passive"].false_count if on_diagonal else high_block_start
        )
        right = slice(high_block_start, len(tile))
        return (
            compare(tile, left, right)
            if left.stop and right.start < right.stop
            else None
        )

    return map_groups(
        tiles_df,
        [*group, "low", "high"],
        compare_tile,
        schema,
        order=["side", "passive"],
    )


def split_tile(left: slice, right: slice) -> Iterator[tuple[slice, slice]]:
    """Split a tile into subtiles with small comparison matrices, each with only the right-side rows it needs."""
    step = max(1, _PAIRS_PER_SUBTILE // (right.stop - right.start))
    for start in range(left.start, left.stop, step):
        yield slice(start, min(start + step, left.stop)), slice(
            max(start, right.start), right.stop
        )


def ordered_pairs(
    matches: np.ndarray, left: slice, right: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile row indices of the true entries in a left-by-right matrix, keeping only left < right."""
    left_idx, right_idx = np.divmod(np.flatnonzero(matches), matches.shape[1])
    left_idx = left_idx + left.start
    right_idx = right_idx + right.start
    is_ordered = left_idx < right_idx
    return left_idx[is_ordered], right_idx[is_ordered]
