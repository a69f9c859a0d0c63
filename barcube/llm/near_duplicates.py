"""Cluster near-duplicate texts using MinHash signatures and a multi-index Hamming join.

1. Texts with identical shingle sets are deduplicated to one *representative*.
2. Representatives that share an index key are *candidates*. All other texts are filtered out without a shuffle.
3. Each candidate is compared with its *anchor*, the most central member of its buckets. This connects even
   a very large cluster of near-duplicates with one comparison per member.
4. The Hamming join then finds every similar pair that is not yet connected. Texts that share many hot buckets
   would be paired in each of them, so they are grouped into a `family`, which `hot_groups` prunes as a whole.

Every edge is verified against the full shingle sets. Verification runs in blocks, so a text with
thousands of candidates is shuffled once per block rather than once per pair.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcube.functions.columns import derive, summarize
from barcube.llm.arrays import run_bounds
from barcube.llm.components import EDGE_SCHEMA, connected_components, spanning_edges
from barcube.llm.hamming import BLOCK_ROWS, HammingIndex, hamming_join, with_shared_keys
from barcube.llm.hot_groups import group_candidates
from barcube.llm.minhash import SKETCH_SCHEMA, shingle_sets, sketch
from barcube.llm.text import text_udf
from barcube.llm.tiles import map_groups
from barcube.operators.joins import lookup, bloom_filter_join
from barcube.session import run_concurrently
from barcube.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

# A signature counts as one row of a block. A text counts in proportion to its shingles, and as at least four rows.
_WEIGHT_EXPR = "greatest(4, n_shingles DIV 250)"
# All-pairs comparison within a bucket is cheap up to this size.
_HOT_BUCKET = 64
_VERSION_EXPR = "struct(doc, text_hash) AS version"


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    *,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    block_rows: int = BLOCK_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return each document's id, `n_shingles`, `component_id` and `kept` flag.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least `similarity`,
    compared using integer arithmetic. `component_id` is the minimum id in the connected component, and that
    document is marked `kept`. Every edge is verified against all shingles, as 64-bit hashes. The false negative
    rate for a pair exactly at the threshold is at most `miss_rate`.

    Null or blank texts have no shingles and no edges. Rows with a null id are dropped. Rows with the same id
    count as one document, using the text with the smallest hash if they differ. Texts are never truncated,
    other columns are ignored regardless of their names, and empty input returns no rows.
    """
    clusters = _assign_clusters(
        docs, similarity, shingle_words, miss_rate, block_rows, id_col, text_col
    )
    is_kept = F.expr("doc = component_id AS kept")
    return clusters.select(
        F.col("doc").alias(id_col), "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    *,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row of `docs` per cluster found by `cluster_near_duplicates`. Rows with a null id are all kept."""
    clusters = _assign_clusters(
        docs, similarity, shingle_words, miss_rate, BLOCK_ROWS, id_col, text_col
    )
    duplicates = materialize(clusters.filter("doc != component_id OR n_rows > 1"))
    unique_docs = bloom_filter_join(
        docs, docs[id_col], duplicates.select("doc"), "anti"
    )
    multi_row_roots = duplicates.filter("doc = component_id")
    if multi_row_roots.isEmpty():
        return unique_docs
    root_rows = bloom_filter_join(
        docs,
        F.struct(docs[id_col], F.xxhash64(docs[text_col])),
        multi_row_roots.selectExpr(_VERSION_EXPR),
        "semi",
    )
    return unique_docs.union(root_rows.dropDuplicates([id_col]))


def _assign_clusters(
    docs: DataFrame,
    similarity: float,
    width: int,
    miss_rate: float,
    block_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    if not 0 < similarity <= 1 or width < 1:
        raise ValueError("the similarity must be in (0, 1], and a shingle needs a word")
    index = HammingIndex.for_similarity(similarity, miss_rate)
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")
    )
    texts = derive(texts.filter("doc IS NOT NULL"), text_hash="xxhash64(text)")

    sketch_udf = text_udf(partial(sketch, width=width, index=index), SKETCH_SCHEMA)
    sketches = summarize(
        texts.withColumn("sketch", sketch_udf("text")),
        ["doc"],
        n_rows="count(*)",
        text_hash="min(text_hash)",
        sketch="min_by(sketch, text_hash)",
    )
    sketches = materialize(sketches.select("doc", "n_rows", "text_hash", "sketch.*"))
    representative_expr = "min_by(struct(doc, text_hash, n_shingles, signature), doc)"
    representatives = summarize(
        sketches.filter("n_shingles > 0"), ["fingerprint"], original=representative_expr
    )
    representatives = materialize(representatives.select("fingerprint", "original.*"))

    threshold = Fraction(similarity).limit_denominator(10**6)
    roots = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_components(
            representatives, texts, index, width, threshold, block_rows
        ),
    )
    clusters = representatives.join(
        roots.withColumnRenamed("node", "doc"), "doc", "left"
    )
    clusters = clusters.selectExpr(
        "fingerprint", "coalesce(other, doc) AS component_id"
    )
    members = lookup(sketches.drop("signature"), clusters, ["fingerprint"]).drop(
        "fingerprint"
    )
    return derive(members, component_id="coalesce(component_id, doc)")


def _find_components(
    representatives: DataFrame,
    texts: DataFrame,
    index: HammingIndex,
    width: int,
    threshold: Fraction,
    block_rows: int,
) -> DataFrame:
    """Return the `connected_components` of the verified edges between representatives."""
    candidates = materialize(
        with_shared_keys(representatives.drop("fingerprint"), index)
    )
    leaders = _bucket_leaders(candidates)
    candidate_texts = bloom_filter_join(
        texts,
        F.struct("doc", "text_hash"),
        candidates.selectExpr(_VERSION_EXPR),
        "semi",
    )
    candidate_texts, anchors, families = run_concurrently(
        candidates.sparkSession,
        lambda: materialize(
            candidate_texts.select("doc", "text").dropDuplicates(["doc"])
        ),
        lambda: materialize(_assign_anchors(leaders, block_rows)),
        lambda: _group_hot_buckets(leaders),
    )
    verify = partial(_confirmed_links, candidate_texts, width, threshold)

    anchor_components = connected_components(verify(_anchor_candidates(anchors)))
    assigned = candidates.join(anchors, "doc").join(
        anchor_components.withColumnRenamed("node", "doc"), "doc", "left"
    )
    assigned = derive(
        assigned.join(families, "doc", "left"),
        component="coalesce(other, doc)",
        weight=_WEIGHT_EXPR,
    )
    assigned, metrics = materialize_with_metrics(
        assigned.select(
            "doc",
            "signature",
            "keys",
            "block",
            "component",
            "family",
            "n_shingles",
            "weight",
        ),
        in_families="count(family)",
    )
    join_input = derive(
        assigned, component="IF(family IS NULL, component, xxhash64('family', family))"
    )
    pairs = hamming_join(join_input, index, block_rows)
    if metrics["in_families"]:
        family_pairs = group_candidates(
            assigned.filter("family IS NOT NULL"),
            candidate_texts,
            index,
            width,
            threshold,
            block_rows,
        )
        pairs = pairs.union(family_pairs)
    return connected_components(anchor_components.union(verify(pairs)))


def _bucket_leaders(candidates: DataFrame) -> DataFrame:
    """Return a row per `doc` and bucket, with the bucket's `leader` (highest `crowding`) and `is_hot` flag."""
    members = candidates.selectExpr(
        "explode(keys) AS key", "doc", "n_shingles", "crowding"
    )
    leaders = summarize(
        members,
        ["key"],
        leader="max(struct(crowding, doc)).doc",
        is_hot=f"count(*) > {_HOT_BUCKET}",
    )
    return lookup(members, materialize(leaders), ["key"], "inner")


def _group_hot_buckets(leaders: DataFrame) -> DataFrame:
    """Assign each `doc` in a hot bucket a `family`: the minimum id connected to it through hot buckets."""
    roots = connected_components(
        leaders.filter("is_hot").selectExpr("doc AS node", "leader AS other").distinct()
    )
    return roots.selectExpr(
        "explode(array(node, other)) AS doc", "other AS family"
    ).distinct()


def _assign_anchors(leaders: DataFrame, block_rows: int) -> DataFrame:
    """Assign each `doc` an `anchor` (its most frequent bucket leader) and a `block` within that anchor's documents."""
    anchors = materialize(
        summarize(leaders, ["doc", "n_shingles"], anchor="mode(leader, true)")
    )
    block_counts = summarize(
        anchors, ["anchor"], blocks=f"ceil(sum({_WEIGHT_EXPR}) / {block_rows})"
    )
    anchors = lookup(anchors, block_counts, ["anchor"], "inner")
    return anchors.selectExpr(
        "doc", "anchor", "xxhash64(anchor, pmod(xxhash64(doc), blocks)) AS block"
    )


def _anchor_candidates(anchors: DataFrame) -> DataFrame:
    """Pair each document with its anchor, using the output schema of `hamming_join`."""
    pairs = anchors.filter("doc != anchor")
    return pairs.selectExpr(
        "block AS low",
        "block AS high",
        "array(anchor) AS firsts",
        "array(doc) AS seconds",
    )


def _confirmed_links(
    texts: DataFrame, width: int, threshold: Fraction, candidates: DataFrame
) -> DataFrame:
    """Return spanning edges for the candidate pairs whose similarity is at least `threshold`.

    A tile is a pair of blocks, and receives the text of every document in its candidate pairs. The pairs are
    attached to the row with the minimum document id, which is deterministic if a lost task is recomputed.
    """
    tiles = summarize(
        candidates, ["low", "high"], pairs="collect_list(struct(firsts, seconds))"
    )
    doc_ids_expr = (
        "sort_array(array_union(flatten(pairs.firsts), flatten(pairs.seconds)))"
    )
    members_expr = f"transform({doc_ids_expr}, (doc, at) -> struct(doc, IF(at = 0, pairs, NULL) AS pairs))"
    tile_docs = tiles.selectExpr("low", "high", f"inline({members_expr})")
    verify = partial(_verify_tile, width, threshold)
    return map_groups(
        tile_docs.hint("merge").join(texts, "doc"),
        ["low", "high"],
        verify,
        EDGE_SCHEMA,
        order=["doc"],
    )


def _verify_tile(
    width: int, threshold: Fraction, tile: pa.RecordBatch
) -> pa.RecordBatch:
    ids = tile["doc"].to_numpy()
    pairs = tile["pairs"].flatten()
    endpoints = np.sort(
        [
            ids.searchsorted(pairs.field(end).flatten().to_numpy())
            for end in ("firsts", "seconds")
        ],
        axis=0,
    )
    left, right = np.divmod(np.unique(endpoints[0] * len(ids) + endpoints[1]), len(ids))
    shingles, bounds = shingle_sets(tile["text"], width)
    sets = np.split(
        pc.dictionary_encode(pa.array(shingles)).indices.to_numpy().astype(np.intp),
        bounds[1:-1],
    )

    in_left_set = np.zeros(len(shingles), bool)
    intersection_sizes = []
    for start, end in pairwise(run_bounds(left)):
        in_left_set[sets[left[start]]] = True
        intersection_sizes += [
            np.count_nonzero(in_left_set[sets[i]]) for i in right[start:end].tolist()
        ]
        in_left_set[sets[left[start]]] = False

    sizes = np.diff(bounds)
    intersection_sizes = np.array(intersection_sizes, np.int64)
    union_sizes = sizes[left] + sizes[right] - intersection_sizes
    is_match = (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    return spanning_edges(ids[left[is_match]], ids[right[is_match]])
