import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barcube.llm import near_duplicates, tiles
from barcube.llm.components import EDGE_SCHEMA, connected_components
from barcube.llm.hamming import HammingIndex, hamming_join, with_shared_keys
from barcube.llm.minhash import shingle_sets, sketch
from barcube.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from barcube.sources.scratch import materialize
from tests.comparing import rows_of, count_shuffled_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    find_connected_components,
    with_conflicting_columns,
    words,
)


def extract_shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def cluster_by_brute_force(texts, threshold_pct):
    shingles = [extract_shingles(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    cluster_ids = find_connected_components(range(len(shingles)), edges)
    return [
        (doc, len(shingles[doc]), cluster_ids[doc], cluster_ids[doc] == doc)
        for doc in range(len(shingles))
    ]


def apply_random_edits(base, num_edits, seed):
    edited = list(base)
    for pos in random.Random(seed).sample(range(len(base)), num_edits):
        edited[pos] = f"edit{seed}"
    return " ".join(edited)


def test_clusters_match_brute_force_when_hot_group_is_split_into_small_blocks(spark):
    base = words(150, "base")
    chain = words(400, "chain")
    long = words(60_000, "long")
    numbered = [f"w{n}" for n in range(24)]
    texts = [
        *(apply_random_edits(base, seed % 7, seed) for seed in range(90)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 6)),
        *(" ".join(words(40, seed) + base[:50]) for seed in range(20)),
        # Sharing 17 of 20 shingles puts the Jaccard similarity exactly at the 0.85 threshold.
        *(" ".join(part) for part in (numbered, numbered[:21], numbered[4:])),
        *("One two", "ONE\ttwo ", "one two three", "É", "é", "one\xa0two"),
        *(
            " ".join(long),
            apply_random_edits(long, 20, 1),
            " ".join(long[:30_000] + words(30_000, "other end")),
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    docs = with_conflicting_columns(
        make_df(spark, enumerate(texts)), "doc", "sketch", "text_hash", "kept"
    )
    assert rows_of(
        cluster_near_duplicates(docs, 0.85, block_rows=8)
    ) == cluster_by_brute_force(texts, 85)


def test_clusters_match_brute_force_with_shared_edits_variants_and_common_passage(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_HOT_BUCKET", 12)
    rng = random.Random(0)
    base = words(120, "base")
    passage = words(90, "passage")

    def perturb_text(tokens, num_edits):
        edited = list(tokens)
        for pos in sorted(
            rng.sample(range(0, len(tokens), 9), num_edits), reverse=True
        ):
            edited[pos : pos + 1] = rng.choice([[], ["of"], [edited[pos], "the"]])
        return " ".join(edited)

    variant = base[:95] + words(25, "variant")
    texts = [
        *(perturb_text(base, rng.randint(3, 5)) for _ in range(260)),
        *(perturb_text(variant, rng.randint(0, 4)) for _ in range(60)),
        *(
            perturb_text(passage + words(5 + doc // 2, doc // 2), doc % 2)
            for doc in range(90)
        ),
    ]
    expected = cluster_by_brute_force(texts, 80)
    assert (
        0.2 < np.mean([is_representative for *_, is_representative in expected]) < 0.8
    )
    assert (
        rows_of(
            cluster_near_duplicates(make_df(spark, enumerate(texts)), block_rows=16)
        )
        == expected
    )


def test_clustering_scales_near_linearly_on_sparsely_connected_near_duplicates(
    spark, monkeypatch
):
    original_map_groups = tiles.map_groups
    original_confirmed_links = near_duplicates._confirmed_links
    metrics = []

    def count_rows(df, *args, **kwargs):
        metrics[-1]["rows"] += (df := materialize(df)).count()
        return original_map_groups(df, *args, **kwargs)

    def count_pairs(*args):
        candidates = materialize(args[-1])
        pairs = candidates.selectExpr(
            "explode(zip_with(firsts, seconds, (a, b) -> sort_array(array(a, b))))"
        )
        metrics[-1]["pairs"] += pairs.distinct().count()
        return original_confirmed_links(*args[:-1], candidates)

    monkeypatch.setattr(tiles, "map_groups", count_rows)
    monkeypatch.setattr(near_duplicates, "_confirmed_links", count_pairs)
    base = words(200, "base")
    for num_docs in (2000, 4000):
        metrics.append({"rows": 0, "pairs": 0})
        cluster_near_duplicates(
            make_df(
                spark,
                ((seed, apply_random_edits(base, 4, seed)) for seed in range(num_docs)),
            )
        )
    assert all(
        0 < metrics[1][name] < 2.5 * metrics[0][name] for name in ("rows", "pairs")
    ), metrics
    assert metrics[1]["pairs"] < 2 * 4000


def test_only_dropped_texts_are_shuffled_without_broadcast_joins(
    spark, forbid_broadcasts
):
    forbid_broadcasts()
    deduplicated = drop_near_duplicates(
        make_df(spark, ((doc, " ".join(words(30, doc % 950))) for doc in range(1000)))
    )
    assert (
        50 <= count_shuffled_rows(deduplicated, "text") < 55
        and deduplicated.count() == 950
    )


def test_deduplication_keeps_one_row_per_cluster_and_all_null_id_rows(spark):
    base = words(100, "base")
    rows = [
        (5, apply_random_edits(base, 1, 0)),
        *[(3, " ".join(base))] * 3,
        (None, " ".join(base)),
        (7, None),
        (8, None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [*rows, (9, "this"), (9, "that")]), "doc", "text_hash"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows_of(deduplicated, "doc_id") == [(None,), (3,), (7,), (8,), (9,)]


@pytest.mark.parametrize(
    "index",
    [HammingIndex(3, 4, 2, 1), HammingIndex(2, 12, 1, 2)],
    ids=["2-bit", "1-bit"],
)
def test_hamming_join_returns_each_pair_within_max_distance_once(spark, index):
    symbols = np.random.default_rng(0).integers(
        0, 1 << index.symbol_bits, (150, index.symbols)
    )
    signatures = make_df(
        spark,
        enumerate(index.pack(symbols).tolist()),
        "doc long, signature array<long>",
    )
    keyed_df = with_shared_keys(signatures, index).selectExpr(
        "*", "greatest(doc, 60) AS component", "doc % 4 block"
    )
    pairs = hamming_join(keyed_df, index, block_rows=1).selectExpr(
        "inline(arrays_zip(firsts, seconds))"
    )
    actual = rows_of(pairs, "least(firsts, seconds)", "greatest(firsts, seconds)")
    distances = {
        (a, b): (symbols[a] != symbols[b]).sum()
        for a, b in combinations(range(150), 2)
        if b > 60
    }
    assert index.max_distance in distances.values()
    assert actual == [
        pair for pair, distance in distances.items() if distance <= index.max_distance
    ]


def test_signature_distances_follow_binomial_distribution_used_to_size_index():
    index = HammingIndex.for_similarity(0.8, 1e-5)
    texts = [
        " ".join(f"{pair}.{n}" for n in range(shift, shift + 94))
        for pair in range(2000)
        for shift in (0, 10)
    ]
    chunks = (
        sketch(pa.array(texts), 5, index)
        .field("signature")
        .flatten()
        .to_numpy()
        .reshape(4000, -1)
    )
    distances = (index.unpack(chunks[::2]) != index.unpack(chunks[1::2])).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * index.symbols, rel=0.02)
    assert distances.var() == pytest.approx(0.16 * index.symbols, rel=0.1)
    assert distances.max() <= index.max_distance


def test_distinct_words_produce_distinct_shingle_hashes():
    variants = ["a" * size for size in range(1, 40)] + [
        "a" * i + "\0" + "a" * (39 - i) for i in range(40)
    ]
    hashes, _ = shingle_sets(
        pa.array(
            [*variants, "a\0", "aaaaaaaabbbbbbbbcccccccc", "aaaaaaaaccccccccbbbbbbbb"]
        ),
        5,
    )
    assert len(set(hashes)) == len(variants) + 3


@pytest.mark.parametrize("links_per_task", [30, 1000])
def test_connected_components_are_independent_of_task_count(spark, links_per_task):
    nodes = random.Random(0).sample(range(-40, 40), 80)
    edges = [(nodes[i], nodes[i + 1]) for i in range(79) if i % 25]
    roots = find_connected_components(nodes, edges)
    actual = connected_components(
        make_df(spark, [*edges, edges[0], (3, 3)], EDGE_SCHEMA), links_per_task
    )
    assert rows_of(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize("hot_route", [50_000, 64, 0])
@pytest.mark.parametrize(
    "index",
    [HammingIndex(3), HammingIndex(2, 5, 4, 2), HammingIndex(2, 3, 5, 0)],
    ids=str,
)
def test_shared_keys_match_brute_force_across_skew_thresholds(
    spark, monkeypatch, index, hot_route
):
    monkeypatch.setattr("barcube.llm.hamming._HOT_ROUTE", hot_route)
    rng = np.random.default_rng(0)
    symbols = rng.integers(1 << index.symbol_bits, size=(1500, index.symbols))
    symbols[:600] = np.where(
        rng.random((600, index.symbols)) < 0.8, symbols[0], symbols[:600]
    )
    signatures = index.pack(symbols).tolist()
    masks = index.masks()
    buckets = defaultdict(list)
    for doc, chunks in enumerate(signatures):
        for probe, value in enumerate(
            chunk & mask for chunk in chunks for mask in masks
        ):
            buckets[probe << 48 | value].append(doc)
    expected = sorted(
        (doc, key) for key, docs in buckets.items() if len(docs) > 1 for doc in docs
    )

    actual = with_shared_keys(
        make_df(spark, enumerate(signatures), "doc long, signature array<long>"), index
    )
    assert rows_of(actual, "doc", "explode(keys)") == expected
