"""A multi-index Hamming join over signatures of b-bit symbols.

A signature is split into m chunks. By the pigeonhole principle, two signatures that differ in fewer
than m * (e + 1) symbols have a chunk with at most e errors. Each chunk is therefore indexed once for
every combination of e symbols, with those masked out, so such a pair is guaranteed to share a key. See
Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).

The same principle applies within a chunk: of e + 1 pieces, every key leaves one unmasked. That piece is
the *routing key*. A chunk is shuffled once per routing key, and its index keys are generated after the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcube.functions.columns import derive, summarize
from barcube.llm.arrays import list_array, run_bounds
from barcube.llm.tiles import map_tiles, ordered_pairs, split_tile
from barcube.operators.joins import with_join_hint, lookup

# A key stores a chunk in its low bits and the probe index in its high bits.
_CHUNK_BITS = 48
_MAX_CHUNKS = 64
_KEYS_PER_TASK = 1_000_000
_PROBE_STRIDE = 64
_IS_PROBED = f"pmod(xxhash64(doc), {_PROBE_STRIDE}) = 0"
# A routing key with more signatures than this is treated as skewed and split across tasks.
_HOT_ROUTE = 50_000
BLOCK_ROWS = 1024
PAIRS_SCHEMA = "low long, high long, firsts array<long>, seconds array<long>"


@dataclass(frozen=True)
class HammingIndex:
    """The layout of a signature, stored as one long per chunk, and the number of errors allowed per chunk."""

    chunks: int
    chunk_symbols: int = 6
    symbol_bits: int = 8
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.chunk_errors < self.chunk_symbols:
            raise ValueError("a chunk must have more symbols than allowed errors")
        if self.chunk_symbols * self.symbol_bits > _CHUNK_BITS:
            raise ValueError(f"a chunk holds at most {_CHUNK_BITS} bits")
        if not 0 < self.probes < 1 << 63 - _CHUNK_BITS:
            raise ValueError(f"{self.probes} keys per signature can't be indexed")

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> HammingIndex:
        """Return the most selective index that finds pairs whose symbols match with probability `similarity`.

        Such a pair exceeds `max_distance` with probability at most `miss_rate`, and closer pairs far less often.
        """
        for chunk_symbols in range(6, 1, -1):
            for num_chunks in range(1, _MAX_CHUNKS + 1):
                index = cls(num_chunks, chunk_symbols, _CHUNK_BITS // chunk_symbols)
                miss_probability = sum(
                    math.comb(index.symbols, errors)
                    * (1 - similarity) ** errors
                    * similarity ** (index.symbols - errors)
                    for errors in range(index.max_distance + 1, index.symbols + 1)
                )
                if miss_probability <= miss_rate:
                    return index
        raise ValueError(
            f"a similarity of {similarity} is too low to be found by signatures"
        )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance, in symbols, at which a pair is guaranteed to be found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def probes(self) -> int:
        return self.chunks * math.comb(self.chunk_symbols, self.chunk_errors)

    def masks(self) -> list[int]:
        """Return a mask of the chunk bits that must match for each combination of symbols allowed to differ."""
        fields = self._fields()
        return [
            sum(fields) - sum(masked_out)
            for masked_out in combinations(fields, self.chunk_errors)
        ]

    def pieces(self) -> list[int]:
        """Return the bitmask of each of a chunk's `chunk_errors + 1` pieces."""
        num_pieces = self.chunk_errors + 1
        return [sum(self._fields()[offset::num_pieces]) for offset in range(num_pieces)]

    def routes(self) -> list[int]:
        """Return the index of the first piece that each of the `masks` fully preserves."""
        return [
            [piece & mask == piece for piece in self.pieces()].index(True)
            for mask in self.masks()
        ]

    def pack(self, symbols: np.ndarray) -> np.ndarray:
        """Bit-pack each row of symbols into a row of chunks."""
        grouped = symbols.astype(np.int64).reshape(
            len(symbols), self.chunks, self.chunk_symbols
        )
        return (grouped << self._shifts()).sum(axis=2)

    def unpack(self, chunks: np.ndarray) -> np.ndarray:
        symbol_mask = (1 << self.symbol_bits) - 1
        symbols = (chunks[:, :, None] >> self._shifts()) & symbol_mask
        return symbols.reshape(len(chunks), self.symbols).astype(
            np.min_scalar_type(symbol_mask)
        )

    def close_pairs(
        self, symbols: np.ndarray, first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter pairs of row indices to those within `max_distance`."""
        is_close = (symbols[first] != symbols[second]).sum(
            axis=1, dtype=np.uint16
        ) <= self.max_distance
        return first[is_close], second[is_close]

    def _fields(self) -> list[int]:
        return [
            (1 << self.symbol_bits) - 1 << self.symbol_bits * i
            for i in range(self.chunk_symbols)
        ]

    def _shifts(self) -> np.ndarray:
        return np.arange(self.chunk_symbols) * self.symbol_bits


def with_shared_keys(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    """Return the (`doc`, `signature`, ...) rows that share an index key with another row.

    Adds the shared `keys` and `crowding`, the approximate total size of their buckets. `doc` must be unique,
    and `signatures` must be cheap to scan repeatedly.

    Buckets are counted in one shuffle on the routing key. Routing keys that are too large for one task are
    detected by sampling and shuffled by index key instead.
    """
    sample_counts = summarize(
        _explode_routing_keys(signatures.filter(_IS_PROBED), index),
        ["route"],
        seen="count(*)",
    )
    hot_routes = with_join_hint(
        sample_counts.filter(f"seen > {_HOT_ROUTE // _PROBE_STRIDE}").select("route")
    )
    num_partitions = signatures.count() * index.probes // _KEYS_PER_TASK + 1
    num_partitions = max(
        num_partitions, signatures.sparkSession.sparkContext.defaultParallelism
    )
    routed = _explode_routing_keys(signatures.repartition(num_partitions, "doc"), index)

    unskewed = (
        routed.join(hot_routes, "route", "anti")
        .drop("route")
        .repartition(num_partitions, F.expr(_routing_key(index)))
    )
    shared_keys = unskewed.mapInArrow(
        partial(_count_buckets, index), "doc long, key long, members long"
    )
    if not hot_routes.isEmpty():
        shared_keys = shared_keys.unionByName(
            _count_hot_buckets(routed.join(hot_routes, "route", "semi"), index)
        )
    return summarize(
        shared_keys, ["doc"], keys="collect_list(key)", crowding="sum(members)"
    ).join(signatures, "doc")


def hamming_join(
    candidates: DataFrame, index: HammingIndex, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return all pairs within `index.max_distance` that are in different components, grouped by block pair.

    `candidates` is the output of `with_shared_keys` plus two long columns. Rows with the same `component`
    are not compared, and `block` identifies the documents the caller wants colocated. Each output row has a
    `low` and a `high` block, with the pairs between them in the arrays `firsts` and `seconds`. A block
    pair may span several rows, but each document pair appears once.
    """
    members = candidates.selectExpr(
        "explode(keys) AS key", "doc", "signature", "component", "block"
    )
    return map_tiles(
        filter_mixed_buckets(members),
        ["key"],
        "doc",
        block_rows,
        partial(_match_tile, index),
        PAIRS_SCHEMA,
    )


def filter_mixed_buckets(members: DataFrame, camp: str = "component") -> DataFrame:
    """Return the (`key`, `doc`) rows of buckets with several values of the grouping expression `camp`, for `map_tiles`.

    Each bucket's largest group is marked passive. Buckets with identical members are deduplicated, keeping
    the smallest key.
    """
    aggregations = {
        "size": "count(*)",
        "least": "min(doc)",
        "digest": "bit_xor(xxhash64(doc))",
    }
    buckets = summarize(
        summarize(members, ["key", f"{camp} AS camp"], **aggregations),
        ["key"],
        size="sum(size)",
        main="max(struct(size, camp))",
        least="min(least)",
        digest="bit_xor(digest)",
    ).filter("main.size < size")
    deduplicated = summarize(
        buckets, ["least", "size", "digest"], bucket="min(struct(key, main))"
    ).selectExpr(
        "bucket.key",
        "bucket.main.camp AS main_camp",
        "size - bucket.main.size AS active_rows",
        "bucket.main.size AS passive_rows",
    )
    return derive(
        lookup(members, deduplicated, ["key"], "inner"), passive=f"{camp} <=> main_camp"
    ).drop("main_camp")


def _explode_routing_keys(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    """Return one row per `doc` and `route`. `parcel` is the chunk with its chunk and piece index in the high bits."""
    num_pieces = len(index.pieces())
    tagged_chunks = (
        f"chunk | shiftleft(bigint(chunk_no * {num_pieces} + {piece}), {_CHUNK_BITS})"
        for piece in range(num_pieces)
    )
    chunks = signatures.selectExpr("doc", "posexplode(signature) AS (chunk_no, chunk)")
    return derive(
        chunks.selectExpr(
            "doc", f"explode(array({', '.join(tagged_chunks)})) AS parcel"
        ),
        route=_routing_key(index),
    )


def _routing_key(index: HammingIndex) -> str:
    """Build the SQL expression for a `parcel`'s routing key, which masks out the other pieces of its chunk."""
    cases = (
        f"WHEN {i} THEN {piece | -1 << _CHUNK_BITS}L"
        for i, piece in enumerate(index.pieces())
    )
    return f"parcel & CASE shiftright(parcel, {_CHUNK_BITS}) % {len(index.pieces())} {' '.join(cases)} END"


def _count_buckets(
    index: HammingIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (`doc`, `key`, `members`) for the shared keys in one partition, where `members` is the bucket size."""
    if not (all_batches := list(batches)):
        return
    docs, tagged_chunks = (
        np.concatenate([batch[name].to_numpy() for batch in all_batches])
        for name in ("doc", "parcel")
    )
    chunk_idx, piece_idx = np.divmod(tagged_chunks >> _CHUNK_BITS, len(index.pieces()))
    masks = index.masks()
    for mask_idx, (mask, route) in enumerate(zip(masks, index.routes())):
        route_rows = np.flatnonzero(piece_idx == route)
        keys = (tagged_chunks[route_rows] & mask) | (
            (chunk_idx[route_rows] * len(masks) + mask_idx) << _CHUNK_BITS
        )
        order = keys.argsort()
        bucket_sizes = (
            np.diff(run_bounds(keys[order])) if len(route_rows) else route_rows
        )
        counts = np.repeat(bucket_sizes, bucket_sizes).astype(np.int64)
        shared = order[counts > 1]
        yield pa.record_batch(
            {
                "doc": docs[route_rows[shared]],
                "key": keys[shared],
                "members": counts[counts > 1],
            }
        )


def _count_hot_buckets(routed: DataFrame, index: HammingIndex) -> DataFrame:
    """Count buckets like `_count_buckets`, but shuffle by index key to handle skewed routing keys.

    Hot buckets don't need to be colocated either. A sample is enough to prove that the key is shared and
    to estimate the bucket size, so their rows are salted across partitions.
    """
    masks = index.masks()
    num_pieces = len(index.pieces())
    tag = f"shiftright(parcel, {_CHUNK_BITS})"
    keys = ", ".join(
        f"""IF({tag} % {num_pieces} = {route},
               (parcel & {mask}L) | shiftleft({tag} DIV {num_pieces} * {len(masks)} + {mask_idx}, {_CHUNK_BITS}), NULL)"""
        for mask_idx, (mask, route) in enumerate(zip(masks, index.routes()))
    )
    postings = routed.selectExpr("doc", f"explode(array({keys})) AS key").filter(
        "key IS NOT NULL"
    )
    estimates = summarize(
        postings.filter(_IS_PROBED), ["key"], estimate=f"{_PROBE_STRIDE} * count(*)"
    )
    postings = postings.join(
        with_join_hint(estimates.filter(f"estimate > {2 * _PROBE_STRIDE}")),
        "key",
        "left",
    )
    bucket_size = "coalesce(estimate, count(*) OVER (PARTITION BY key, IF(estimate IS NULL, 0, doc)))"
    return postings.selectExpr("doc", "key", f"{bucket_size} AS members").filter(
        "members > 1"
    )


def _match_tile(
    index: HammingIndex, tile: pa.RecordBatch, left: slice, right: slice
) -> pa.RecordBatch | None:
    chunks = tile["signature"].flatten().to_numpy().reshape(len(tile), index.chunks)
    symbols = index.unpack(chunks)
    components = tile["component"].to_numpy()
    docs = tile["doc"].to_numpy()
    blocks = tile["block"].to_numpy()
    masks = index.masks()
    chunk_idx, mask_idx = divmod(tile["key"][0].as_py() >> _CHUNK_BITS, len(masks))

    pair_batches = []
    for rows, columns in split_tile(left, right):
        first, second = ordered_pairs(
            components[rows, None] != components[columns], rows, columns
        )
        first, second = index.close_pairs(symbols, first, second)
        # A close pair shares many keys. To avoid duplicates, emit it only from the first shared key's bucket.
        differences = chunks[first, : chunk_idx + 1] ^ chunks[second, : chunk_idx + 1]
        for i, mask in enumerate(masks):
            is_new = (differences[:, : chunk_idx + (i < mask_idx)] & mask).all(axis=1)
            first = first[is_new]
            second = second[is_new]
            differences = differences[is_new]
        if len(first):
            pair_batches.append(pack_pairs_by_block(docs, blocks, first, second))
    return pa.concat_batches(pair_batches) if pair_batches else None


def pack_pairs_by_block(
    docs: np.ndarray, blocks: np.ndarray, first: np.ndarray, second: np.ndarray
) -> pa.RecordBatch:
    """Group pairs of tile rows by block pair into a `PAIRS_SCHEMA` batch."""
    low = np.minimum(blocks[first], blocks[second])
    high = np.maximum(blocks[first], blocks[second])
    order = np.lexsort((high, low))
    bounds = run_bounds(low[order], high[order])
    return pa.record_batch(
        {
            "low": low[order[bounds[:-1]]],
            "high": high[order[bounds[:-1]]],
            "firsts": list_array(bounds, docs[first[order]]),
            "seconds": list_array(bounds, docs[second[order]]),
        }
    )
