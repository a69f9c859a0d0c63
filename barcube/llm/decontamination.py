"""Detect benchmark items in a corpus, even when their numbers, names and units have been changed.

Documents and items are canonicalized into `templates`, and their `template_windows` are joined on hash.
Windows with the same offset form an alignment, which is accepted if its slot values are consistent:
where the item repeats a value the document must repeat one too, and vice versa. Each window is also hashed
verbatim, so exact copies are found regardless of how capitalisation affects name detection.

Text shared by items with different templates, such as an instruction, is *boilerplate*. Only the rest of an
item counts towards a match, unless too few tokens remain; then a document must contain the entire item.

A size-bounded Bloom filter drops nearly all corpus windows before the join. It has no false negatives,
and the join removes its false positives. A document's remaining windows are its *evidence*. Documents
are deduplicated by evidence before matching, which avoids a join explosion when many documents share
a passage or template with many items.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcube.functions.columns import derive, summarize
from barcube.llm.template_windows import (
    ITEM_SCHEMA,
    VERBATIM,
    WINDOWS_SCHEMA,
    document_windows,
    item_windows,
)
from barcube.llm.templates import canonicalize
from barcube.llm.text import text_udf
from barcube.operators.joins import with_join_hint, lookup, bloom_filter_join
from barcube.sources.scratch import materialize, materialize_with_metrics

_MAX_FILTER_WORDS = 1 << 20
# Each window sets three bits in one Bloom filter word. Each bit position comes from six bits of its hash.
_FILTER_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class MatchRules:
    window: int = 8
    """Tokens per window. A shorter item forms a single window."""
    min_item_tokens: int = 5
    """Shorter items are indistinguishable from ordinary prose, so they only match an entire line or text verbatim."""
    min_matched_tokens: int = 13
    """Minimum number of an item's tokens that a document must contain, unless it contains all of them."""
    min_consistency: float = 0.75
    """Minimum ratio of distinct slot values, on either side, to distinct (item, document) value pairs."""

    def __post_init__(self) -> None:
        if not 1 <= self.min_item_tokens <= self.window:
            raise ValueError("min_item_tokens must lie between 1 and the window's size")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row for each pair of a document and a `benchmark` item (`item_id`, `text`) it contains.

    The columns are the document id, `item_id`, `matched_tokens` (excluding boilerplate), `coverage` (the
    fraction of the item's tokens matched) and `reparameterised` (true if part of the match has different slot
    values). Items are deduplicated by text, keeping the minimum id.

    Null and empty texts match nothing, and long texts are not truncated. Rows with the same id, including null,
    count as one document. Extra columns are ignored, and the result is empty if either input is empty.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    evidence, leaks = _leaks_by_evidence(texts, benchmark, rules)
    return (
        lookup(evidence, leaks, ["evidence"], "inner")
        .drop("evidence")
        .withColumnRenamed("doc", id_col)
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `contaminated` flag, `n_items` and highest-coverage leak for each row of `docs`.

    Coverage ties are broken by preferring verbatim matches, then the minimum item id. Edge cases are handled
    as in `find_leaks`, but the (document, item) pairs are never enumerated.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    evidence, leaks = _leaks_by_evidence(texts, benchmark, rules)
    leak_summary = summarize(
        leaks,
        ["evidence"],
        n_items="count(*)",
        fullest="min(struct(-coverage AS rank, reparameterised, item_id, matched_tokens, coverage))",
    )
    contaminated = lookup(
        evidence, leak_summary, ["evidence"], "inner"
    ).withColumnRenamed("doc", "leaky")
    report = (
        texts.select("doc")
        .join(contaminated, F.expr("doc <=> leaky"), "left")
        .selectExpr(
            "doc",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "fullest.item_id",
            "coalesce(fullest.matched_tokens, 0) AS matched_tokens",
            "coalesce(fullest.coverage, 0) AS coverage",
            "coalesce(fullest.reparameterised, false) AS reparameterised",
        )
    )
    return report.withColumnRenamed("doc", id_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows of `docs` whose text contains a benchmark item. All columns are kept, and ids are not used."""
    digest = F.unhex(F.md5(docs[text_col]))
    texts = docs.select(digest.alias("doc"), docs[text_col].alias("text"))
    evidence, leaks = _leaks_by_evidence(texts, benchmark, rules)
    contaminated = lookup(
        evidence, leaks.select("evidence").distinct(), ["evidence"], "semi"
    )
    return bloom_filter_join(docs, digest, contaminated.select("doc"), "anti")


def _leaks_by_evidence(
    texts: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> tuple[DataFrame, DataFrame]:
    """Return the `evidence` digest of each `doc` that shares a window with an item, and the leaks per digest."""
    items, index, widths = _index_items(benchmark, rules)
    doc_windows = _matching_windows(texts, index, widths, rules)

    origins = summarize(doc_windows, ["owner", "reading"], origin="min(found_at)")
    digest_sql = ", ".join(
        f"bit_xor(xxhash64({seed}, hash, found_at - origin, found_slots))"
        for seed in (0, 1)
    )
    windows_with_origin = lookup(doc_windows, origins, ["owner", "reading"], "inner")
    evidence = materialize(
        summarize(windows_with_origin, ["owner"], evidence=f"struct({digest_sql})")
    )
    deduped_windows = lookup(
        doc_windows,
        summarize(evidence, ["evidence"], owner="min(owner)"),
        ["owner"],
        "inner",
    )
    matches = _consistent_matches(
        deduped_windows.join(index, ["hash", "reading"]), rules
    )
    return evidence.select("owner.doc", "evidence"), _matches_to_leaks(
        lookup(matches, items, ["item"], "inner")
    )


def _index_items(
    benchmark: DataFrame, rules: MatchRules
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return the distinct items (with `counted` tokens and `needed` threshold), the window index and window widths."""
    parse_item = text_udf(
        lambda texts: item_windows(
            canonicalize(texts), rules.window, rules.min_item_tokens
        ),
        ITEM_SCHEMA,
    )
    texts = summarize(
        benchmark.select("item_id", "text"), ["text"], item_id="min(item_id)"
    )
    parsed, metrics = materialize_with_metrics(
        derive(texts, read=parse_item("text")).selectExpr(
            "xxhash64(text) AS item", "item_id", "read.*"
        ),
        widths="array_distinct(flatten(collect_set(IF(text_tokens > 0, widths, NULL))))",
    )
    windows = parsed.selectExpr("item", "template", "inline(windows)")
    boilerplate_flags = summarize(
        windows, ["hash"], is_boilerplate="min(template) < max(template)"
    )
    windows = materialize(
        lookup(windows, boilerplate_flags.hint("merge"), ["hash"], "inner").drop(
            "template"
        )
    )

    boilerplate = summarize(
        windows.filter("is_boilerplate"),
        ["item"],
        shared="flatten(collect_set(sequence(first, last)))",
    )
    items = derive(
        parsed.join(boilerplate, "item", "left"), tokens="sequence(0, text_tokens - 1)"
    )
    items = derive(items, own="coalesce(array_except(tokens, shared), tokens)")
    items = derive(items, has_own=f"size(own) >= {rules.min_item_tokens}").selectExpr(
        *("item", "item_id", "has_own"),
        "IF(has_own, own, tokens) AS counted",
        f"IF(has_own, least(size(own), {rules.min_matched_tokens}), text_tokens) AS needed",
    )
    indexed_windows = windows.join(items, "item").filter(
        "NOT (is_boilerplate AND has_own)"
    )
    return (
        items,
        with_join_hint(indexed_windows.select(windows.columns).drop("is_boilerplate")),
        metrics["widths"],
    )


def _matching_windows(
    texts: DataFrame, index: DataFrame, widths: Sequence[int], rules: MatchRules
) -> DataFrame:
    """Return each document's distinct windows that appear in the index. Position is ignored for verbatim windows.

    The document id is wrapped in the `owner` struct to make it a null-safe join key.
    """
    bloom = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(index, index.count())
    )

    def extract_candidate_windows(texts: pa.Array) -> pa.Array:
        return document_windows(
            canonicalize(texts),
            widths,
            rules.min_item_tokens,
            partial(_might_contain, bloom.value),
        )

    candidates = texts.select(
        "doc", F.inline(text_udf(extract_candidate_windows, WINDOWS_SCHEMA)("text"))
    )
    matched = candidates.join(
        with_join_hint(index.select("hash").distinct()), "hash", "semi"
    ).selectExpr(
        *("struct(doc) AS owner", "hash", "reading"),
        f"IF(reading = {VERBATIM}, NULL, position) AS found_at",
        "slots AS found_slots",
    )
    return materialize(matched.distinct())


def _consistent_matches(hits: DataFrame, rules: MatchRules) -> DataFrame:
    """Collect the tokens `matched` by consistent alignments, and those `copied` verbatim, per evidence and item.

    The size of every collected array is bounded by the length of a single item.
    """
    slot_pairs_sql = "zip_with(slots, found_slots, (a, b) -> struct(position + a AS wanted, found_at + b AS found))"
    alignments = summarize(
        derive(hits, filled=slot_pairs_sql),
        ["evidence", "item", "reading", "found_at - position AS shift"],
        spans="collect_set(sequence(first, last))",
        pairs="flatten(collect_set(filled))",
    )
    n_values_sql = (
        "least(size(array_distinct(pairs.wanted)), size(array_distinct(pairs.found)))"
    )
    n_pairs_sql = "size(array_distinct(transform(pairs, pair -> xxhash64(pair))))"
    return summarize(
        derive(
            alignments.filter(
                f"{n_values_sql} >= {rules.min_consistency} * {n_pairs_sql}"
            ),
            span="explode(spans)",
        ),
        ["evidence", "item"],
        matched="flatten(collect_set(span))",
        copied=f"flatten(collect_set(IF(reading = {VERBATIM}, span, NULL)))",
    )


def _matches_to_leaks(matches: DataFrame) -> DataFrame:
    scored = derive(
        matches, matched_tokens="bigint(size(array_intersect(counted, matched)))"
    )
    return scored.filter("matched_tokens >= needed").selectExpr(
        *("evidence", "item_id", "matched_tokens"),
        "matched_tokens / size(counted) AS coverage",
        "matched_tokens > size(array_intersect(counted, copied)) AS reparameterised",
    )


def _build_bloom_filter(index: DataFrame, windows: int) -> np.ndarray:
    n_words = min(1 << (8 * windows).bit_length(), _MAX_FILTER_WORDS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(hash, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    nonzero_words = summarize(
        index, [f"hash & {n_words - 1} AS word"], bits=f"bit_or({mask_sql})"
    ).toArrow()
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint64)


def _might_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    words = bloom[hashes.view(np.int64) & len(bloom) - 1]
    candidate_idx = np.flatnonzero(words != 0)
    for shift in _FILTER_SHIFTS:
        candidate_idx = candidate_idx[
            (words[candidate_idx] >> ((hashes[candidate_idx] >> shift) & 63)) & 1 == 1
        ]
    return candidate_idx
