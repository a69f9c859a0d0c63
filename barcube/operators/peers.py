"""Find each ticker's most closely correlated peers within its industry.

An exact result requires scoring every pair, but not materializing a row per pair. Each industry's tickers
are split into tiles, and each tile's returns are packed into time slices. A task streams the slices of a tile
pair through a few matrix multiplications and emits only each ticker's top peers. This distributes a large
industry across many tasks and keeps the tile size independent of history length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barcube.functions.columns import derive, summarize
from barcube.operators.joins import with_join_hint
from barcube.operators.market import minute_returns
from barcube.operators.numbering import number_within_groups
from barcube.operators.stocks import UNKNOWN, current_stocks
from barcube.sources.scratch import materialize

_SCORE_SCHEMA = (
    "industry string, member long, peer long, minute_count long, correlation double"
)
_TILE_PAIR_KEYS = ("industry", "members", "low", "high")
_RANKING_DECIMALS = 6
_MINUTES_PER_SLICE = 256
# A variance this small relative to the mean square is rounding error on constant returns.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def find_closest_peers(
    bars: DataFrame,
    stocks: DataFrame,
    top_k: int = 3,
    min_minutes: int = 60,
    tile_tickers: int = 1024,
) -> DataFrame:
    """Return each ticker's `top_k` peers, ranked by the correlation of minute returns over overlapping minutes."""
    industries = current_stocks(stocks, ["industry"]).filter(
        f"industry NOT IN ('', '{UNKNOWN}')"
    )
    returns = materialize(minute_returns(bars))
    eligible_tickers = summarize(returns, ["ticker"], minutes="count(*)").filter(
        f"minutes >= {min_minutes}"
    )
    numbered_df = number_within_groups(
        eligible_tickers.join(industries, "ticker"), ["industry"], ["ticker"]
    )
    tickers = with_join_hint(
        numbered_df.selectExpr(
            "ticker", "industry", "row_no - 1 AS member", "row_total AS members"
        )
    )

    entry = f"struct(int(member % {tile_tickers}), int(minute_no % {_MINUTES_PER_SLICE}), minute_return)"
    slices = summarize(
        returns.join(tickers, "ticker"),
        [
            "industry",
            "members",
            f"member DIV {tile_tickers} AS tile",
            f"minute_no DIV {_MINUTES_PER_SLICE} AS slice",
        ],
        entries=f"collect_list({entry})",
    )
    replicated_slices = derive(
        slices, partner=f"explode(sequence(0, (members - 1) DIV {tile_tickers}))"
    )
    tile_pairs = derive(
        replicated_slices, low="least(tile, partner)", high="greatest(tile, partner)"
    )
    sorted_pairs = tile_pairs.repartition(*_TILE_PAIR_KEYS).sortWithinPartitions(
        *_TILE_PAIR_KEYS, "slice", "tile"
    )
    scores = sorted_pairs.mapInArrow(
        _make_tile_scorer(top_k, min_minutes, tile_tickers), _SCORE_SCHEMA
    )

    order_by = f"ORDER BY round(correlation, {_RANKING_DECIMALS}) DESC, peer"
    ranked_df = derive(
        scores, rank_no=f"row_number() OVER (PARTITION BY industry, member {order_by})"
    )
    peers = tickers.selectExpr("industry", "member AS peer", "ticker AS peer_ticker")
    top_peers = (
        ranked_df.filter(f"rank_no <= {top_k}")
        .join(tickers, ["industry", "member"])
        .join(peers, ["industry", "peer"])
    )
    return top_peers.select(
        "ticker", "rank_no", "industry", "peer_ticker", "minute_count", "correlation"
    )


def _make_tile_scorer(top_k: int, min_minutes: int, tile_tickers: int) -> Callable:
    """Build the `mapInArrow` function for sorted tile pairs. It is self-contained, so executors don't need this package."""

    def to_dense(entries: pa.ListScalar, num_tickers: int) -> np.ndarray:
        """Convert sparse entries to a presence mask and a returns matrix, each of shape (tickers, minutes)."""
        rows, columns, values = (field.to_numpy() for field in entries.values.flatten())
        matrices = np.zeros((2, num_tickers, _MINUTES_PER_SLICE))
        matrices[0, rows, columns], matrices[1, rows, columns] = 1, values
        return matrices

    def compute_correlations(sums: np.ndarray) -> np.ndarray:
        """Compute pairwise Pearson correlations, with -inf for zero variance or too few overlapping minutes."""
        n, sx, sy, sxx, syy, sxy = sums
        scaled_var_x = n * sxx - sx**2
        scaled_var_y = n * syy - sy**2
        has_variance = (scaled_var_x > _ZERO_VARIANCE_TOLERANCE * n * sxx) & (
            scaled_var_y > _ZERO_VARIANCE_TOLERANCE * n * syy
        )
        denominator = np.sqrt(np.where(has_variance, scaled_var_x * scaled_var_y, 1))
        return np.where(
            has_variance & (n >= min_minutes),
            np.clip((n * sxy - sx * sy) / denominator, -1, 1),
            -np.inf,
        )

    def select_top_peers(
        industry: str, tile: int, peer_tile: int, counts: np.ndarray, scores: np.ndarray
    ) -> pa.RecordBatch:
        top_idx = np.argsort(-scores.round(_RANKING_DECIMALS), axis=1, kind="stable")[
            :, :top_k
        ]
        rows, ranks = np.nonzero(
            np.isfinite(np.take_along_axis(scores, top_idx, axis=1))
        )
        peer_idx = top_idx[rows, ranks]
        return pa.record_batch(
            {
                "industry": pa.repeat(industry, len(rows)),
                "member": tile * tile_tickers + rows,
                "peer": peer_tile * tile_tickers + peer_idx,
                "minute_count": counts[rows, peer_idx].astype(np.int64),
                "correlation": scores[rows, peer_idx],
            }
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for (industry, num_tickers, low, high), pair_rows in groupby(
            rows, lambda row: [row[key].as_py() for key in _TILE_PAIR_KEYS]
        ):
            tile_sizes = [
                min(tile_tickers, num_tickers - tile * tile_tickers)
                for tile in (low, high)
            ]
            sums = np.zeros((6, *tile_sizes))
            for _, slice_rows in groupby(pair_rows, lambda row: row["slice"].as_py()):
                tile_entries = [row["entries"] for row in slice_rows] * (
                    2 if low == high else 1
                )
                if len(tile_entries) == 2:
                    (mask_x, x), (mask_y, y) = map(to_dense, tile_entries, tile_sizes)
                    for acc, left, right in zip(
                        sums,
                        (mask_x, x, mask_x, x**2, mask_x, x),
                        (mask_y, mask_y, y, mask_y, y**2, y),
                    ):
                        acc += left @ right.T
            scores = compute_correlations(sums)
            if low == high:
                np.fill_diagonal(scores, -np.inf)
            else:
                yield select_top_peers(industry, high, low, sums[0].T, scores.T)
            yield select_top_peers(industry, low, high, sums[0], scores)

    return score_partition
