"""Candidate pair generation for texts in the same hot index buckets, run once per group instead of per key.

Thousands of edited copies of a page, or of pages sharing one long passage, all have similar signatures, so
signatures can't tell which of them match. Their shingles can, exactly. Take any set as the group's *core*,
and let a text's *differences* be the symmetric difference between its shingles and the core. Its *excess* is
their count minus (1 - t) / (1 + t) times its own size. Two texts reach the similarity t if and only if

    2 * shared differences >= the sum of their excesses.

If that sum isn't positive, both also match the group's *hub*, the text with the lowest excess. Otherwise they
share a difference, and with differences sorted rarest first, they collide in the bucket of the first one they
share. A text is indexed there only if enough of its differences remain to match another member. Edits that
are unique to one text therefore cost nothing. This is prefix and positional filtering (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008), applied to the differences.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barcube.functions.columns import derive, summarize
from barcube.llm.arrays import list_array, mix64, offsets
from barcube.llm.hamming import (
    PAIRS_SCHEMA,
    HammingIndex,
    filter_mixed_buckets,
    pack_pairs_by_block,
)
from barcube.llm.minhash import shingle_sets
from barcube.llm.tiles import map_groups, map_tiles, ordered_pairs, split_tile
from barcube.operators.joins import lookup
from barcube.sources.scratch import materialize

_PROFILE_SCHEMA = "doc long, differences long, prefix array<long>, parities array<long>"
_BLOCKS_PER_SHARD = 4
_PARITY_BITS = 1024
# A key stores a difference's frequency in its high bits and its hash in the low bits, so keys sort rarest first.
_HASH_BITS = 56
_MAX_FREQUENCY = 127


def group_candidates(
    members: DataFrame,
    texts: DataFrame,
    index: HammingIndex,
    width: int,
    threshold: Fraction,
    block_rows: int,
) -> DataFrame:
    """Return enough candidate pairs to connect all matching texts in each group, in `hamming_join`'s output format.

    `members` has the columns that `hamming_join` requires, plus the group id `family`, `n_shingles`, and
    `weight`, the number of block rows that the text counts as. `texts` maps each `doc` to its `text`.
    """
    # Use units of 1 / step to keep all arithmetic in integers.
    step = threshold.denominator + threshold.numerator
    slack = threshold.denominator - threshold.numerator
    profiles = _build_profiles(members, texts, width, threshold, block_rows).join(
        members.drop("keys"), "doc"
    )
    profiles = materialize(
        derive(profiles, excess=f"{step} * differences - {slack} * n_shingles")
    )

    hubs = summarize(
        profiles, ["family"], hub="min(struct(excess, doc, component, block))"
    )
    with_hubs = derive(
        lookup(profiles, hubs, ["family"], "inner"), at_hub="excess + hub.excess <= 0"
    )
    hub_pairs = with_hubs.filter("at_hub AND component != hub.component").selectExpr(
        "block AS low",
        "block AS high",
        "array(hub.doc) AS firsts",
        "array(doc) AS seconds",
    )
    postings = _candidate_postings(
        derive(with_hubs, component="IF(at_hub, hub.component, component)"), step
    )
    features = profiles.select(
        "doc", "block", "n_shingles", "signature", "parities"
    ).hint("merge")
    match_fn = partial(_match_tile, index, step, slack)
    return hub_pairs.union(
        map_tiles(
            postings.join(features, "doc"),
            ["key"],
            "doc",
            block_rows,
            match_fn,
            PAIRS_SCHEMA,
        )
    )


def _build_profiles(
    members: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    block_rows: int,
) -> DataFrame:
    """Hash each group into blocks (`lot`) and profile them in shards (`share`) of a few blocks per task.

    Block 0 is replicated to every shard, which derives the core from it.
    """
    block_counts = summarize(
        members,
        ["family"],
        lots=f"ceil(sum(weight) * {_BLOCKS_PER_SHARD} / {block_rows})",
    )
    docs = lookup(members.select("doc", "family"), block_counts, ["family"], "inner")
    shard_ids = f"IF(lot = 0, sequence(0, (lots - 1) DIV {_BLOCKS_PER_SHARD}), array(lot DIV {_BLOCKS_PER_SHARD}))"
    assigned = derive(
        docs.hint("merge").join(texts, "doc"), lot="pmod(xxhash64(doc), lots)"
    )
    profile_fn = partial(_profile_shard, width, threshold)
    return map_groups(
        derive(assigned, share=f"explode({shard_ids})"),
        ["family", "share"],
        profile_fn,
        _PROFILE_SCHEMA,
    )


def _profile_shard(
    width: int, threshold: Fraction, share: pa.RecordBatch
) -> pa.RecordBatch | None:
    """Compute the number of `differences`, the `prefix` and the `parities` of each text in a shard.

    The prefix has one more key than the number of differences that a matching text can lack. `parities` has the
    parity of the shingle count in each hash bucket. Two texts differ in at least as many shingles as parity bits.
    """
    block_ids = share["lot"].to_numpy()
    shard_rows = np.flatnonzero(
        block_ids // _BLOCKS_PER_SHARD == share["share"][0].as_py()
    )
    if not len(shard_rows):
        return None
    shingles, bounds = shingle_sets(share["text"], width)
    shingles_by_doc = np.split(shingles, bounds[1:-1])
    in_sample = block_ids == 0
    vocab, doc_counts = np.unique(
        shingles[np.repeat(in_sample, np.diff(bounds))], return_counts=True
    )
    core = vocab[2 * doc_counts > in_sample.sum()]
    frequencies = 1 + np.minimum(doc_counts, in_sample.sum() - doc_counts)
    salt = np.int64(share["family"][0].as_py()).view(np.uint64)

    counts, prefixes, parities = [], [], []
    for doc_shingles in map(shingles_by_doc.__getitem__, shard_rows):
        differences = np.setxor1d(doc_shingles, core, assume_unique=True)
        keys = (mix64(differences ^ salt) >> 64 - _HASH_BITS).view(np.int64)
        positions = vocab.searchsorted(differences)
        in_vocab = vocab.searchsorted(differences, "right") > positions
        keys[in_vocab] |= (
            frequencies[positions[in_vocab]].clip(max=_MAX_FREQUENCY) << _HASH_BITS
        )
        counts.append(len(keys))
        prefixes.append(
            np.sort(keys)[: int(len(doc_shingles) * (1 / threshold - 1)) + 1]
        )
        parities.append(
            np.packbits(
                np.bincount(
                    (doc_shingles % _PARITY_BITS).view(np.int64), minlength=_PARITY_BITS
                )
                & 1
            )
        )
    return pa.record_batch(
        {
            "doc": share["doc"].take(shard_rows),
            "differences": counts,
            "prefix": list_array(
                offsets(list(map(len, prefixes))), np.concatenate(prefixes)
            ),
            "parities": list_array(
                np.arange(len(shard_rows) + 1) * (_PARITY_BITS // 64),
                np.concatenate(parities).view(np.int64),
            ),
        }
    )


def _candidate_postings(profiles: DataFrame, step: int) -> DataFrame:
    """Return each text's postings for the keys where it could match another component, ready for `map_tiles`.

    `reach` is the maximum excess that a matching text can have if this is their first shared key. Two texts
    that both have `reach < excess` can't match on that key, so they don't need to be compared.
    """
    postings = profiles.selectExpr(
        "*", "posexplode(prefix) AS (place, key)"
    ).selectExpr(
        *("key", "doc", "component", "excess"),
        "get(prefix, place - 1) AS key_before",
        f"{2 * step} * (differences - place) - excess AS reach",
    )
    buckets = summarize(
        postings,
        ["key"],
        least_excess="min(excess)",
        most_reach="max(reach)",
        mixed="min(component) < max(component)",
    )
    pruned = lookup(postings, buckets.filter("mixed").hint("merge"), ["key"], "inner")
    pruned = materialize(
        pruned.filter("reach >= least_excess AND excess <= most_reach").select(
            postings.columns
        )
    )
    return filter_mixed_buckets(pruned, camp="IF(reach < excess, NULL, component)")


def _match_tile(
    index: HammingIndex,
    step: int,
    slack: int,
    tile: pa.RecordBatch,
    left: slice,
    right: slice,
) -> pa.RecordBatch | None:
    docs, blocks, components, sizes, excess, excess_limit = (
        tile[name].to_numpy()
        for name in ("doc", "block", "component", "n_shingles", "excess", "reach")
    )
    prev_keys = tile["key_before"].fill_null(-1).to_numpy()
    parities = (
        tile["parities"].flatten().to_numpy().view(np.uint64).reshape(len(tile), -1)
    )
    symbols = index.unpack(
        tile["signature"].flatten().to_numpy().reshape(len(tile), -1)
    )

    pair_batches = []
    for rows, columns in split_tile(left, right):
        within_limit = (excess_limit[rows, None] >= excess[columns]) & (
            excess[rows, None] <= excess_limit[columns]
        )
        first, second = ordered_pairs(
            within_limit & (components[rows, None] != components[columns]),
            rows,
            columns,
        )
        parity_distance = np.bitwise_count(parities[first] ^ parities[second]).sum(
            axis=1, dtype=np.int64
        )
        already_compared = (prev_keys[first] == prev_keys[second]) & (
            prev_keys[first] >= 0
        )
        is_candidate = (
            step * parity_distance <= slack * (sizes[first] + sizes[second])
        ) & ~already_compared
        first, second = index.close_pairs(
            symbols, first[is_candidate], second[is_candidate]
        )
        if len(first):
            pair_batches.append(pack_pairs_by_block(docs, blocks, first, second))
    return pa.concat_batches(pair_batches) if pair_batches else None
