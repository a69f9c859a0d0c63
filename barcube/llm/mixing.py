"""Resample the sources of a corpus to target weights, using only Spark SQL.

`plan_mix` sums the tokens per source and derives each source's sampling rate. `mix_sources` emits
each document floor(rate) times, plus once more with probability equal to the rate's fractional part.
Sampling is based on a per-document hash, so it is deterministic across reruns and task retries.

Sizes are partially aggregated before the shuffle, so a skewed source costs nothing extra. Sources stay in a
DataFrame and can have high cardinality, such as one per website. Rates for the sources with the most documents
are broadcast, so their texts are never shuffled, and each remaining source is too small to overload a task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcube.functions.columns import derive, summarize
from barcube.operators.joins import with_join_hint
from barcube.operators.series import Series
from barcube.sources.scratch import materialize, materialize_with_metrics

_RANDOM_BITS = 53
_BROADCAST_SOURCES = 50_000


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def round_robin_weights(
    docs: DataFrame, pattern: Sequence[float], *, source_col: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources in code point order, nulls last."""
    if not pattern:
        raise ValueError("the pattern needs a weight")
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    sources = materialize(derive(sources, corpus="0", unnamed="source IS NULL"))
    numbered = Series.of(sources, ["corpus"], ["unnamed", "source"]).rows()
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    return numbered.select(
        "source", weights[F.expr(f"int((row_no - 1) % {len(pattern)})")].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_repeats: float = 3,
    size: Column | str | None = None,
    source_col: str = "source",
) -> DataFrame:
    """Compute `documents`, `source_size`, `weight`, `target` tokens and sampling `rate` per `source` in `docs`.

    A budget of `share` times the total token count is allocated in proportion to `weights` (`source`, `weight`).
    Each target is capped at `max_repeats` times the source's size, and the excess is redistributed until no
    source exceeds its cap. If every source is capped, the mix is smaller than requested. `size` is a document's
    token count; it defaults to the `word_count` of `text`, and null counts as 0.

    A null source is treated like any other. A source with no positive, finite weight or no tokens gets a target
    and rate of 0. If a source has several weights, the maximum is used. Empty input returns no rows.
    """
    if not (0 <= share < math.inf and 0 < max_repeats < math.inf):
        raise ValueError(
            "share must not be negative, max_repeats must be positive, and both finite"
        )
    doc_sizes = docs.select(
        source_col, word_count("text") if size is None else size
    ).toDF("source", "size")
    source_sizes = summarize(
        doc_sizes,
        ["source"],
        documents="count(*)",
        source_size="coalesce(sum(size), 0)",
    )
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    source_weights = summarize(
        valid_weights, ["source AS weighted"], weight="double(max(weight))"
    )
    sources = source_sizes.join(source_weights, F.expr("source <=> weighted"), "left")
    sources = sources.selectExpr(
        "source", "documents", "source_size", "coalesce(weight, 0) AS weight"
    )
    sources, metrics = materialize_with_metrics(sources, size="sum(source_size)")

    cap = F.col("source_size") * float(max_repeats)
    uncapped_target = F.col("weight") * _tokens_per_weight(
        sources, cap, share * (metrics["size"] or 0)
    )
    rate = F.when(
        cap > 0,
        F.least(uncapped_target / F.col("source_size"), F.lit(float(max_repeats))),
    ).otherwise(0.0)
    return sources.withColumns({"target": F.least(uncapped_target, cap), "rate": rate})


def mix_sources(
    docs: DataFrame,
    plan: DataFrame,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Resample `docs` at each source's `rate` in `plan`, keeping all columns and adding a zero-based `copy` index.

    An existing `copy` column is replaced. Sampling depends only on `seed`, the source and the id, so rows with
    the same source and id, including duplicates and null ids, get the same number of copies. The text is not
    inspected, so empty texts are sampled like any other. Sources missing from `plan` are dropped.
    """
    rates, metrics = materialize_with_metrics(
        plan.filter("rate > 0"), sources="count(*)"
    )
    resample = partial(_resample, seed=seed, id_col=id_col, source_col=source_col)
    if metrics["sources"] <= _BROADCAST_SOURCES:
        return resample(docs, rates)

    counts = (
        rates
        if "documents" in rates.columns
        else _documents_per_source(docs, source_col)
    )
    largest = with_join_hint(
        counts.orderBy(F.desc("documents"), "source")
        .limit(_BROADCAST_SOURCES)
        .select("source")
    )
    broadcast_rates = rates.join(
        largest, rates["source"].eqNullSafe(largest["source"]), "semi"
    )
    remaining_docs = docs.join(
        largest, docs[source_col].eqNullSafe(largest["source"]), "anti"
    )
    return resample(docs, broadcast_rates).union(resample(remaining_docs, rates))


def _documents_per_source(docs: DataFrame, source_col: str) -> DataFrame:
    return summarize(
        docs.select(F.col(source_col).alias("source")), ["source"], documents="count(*)"
    )


def _resample(
    docs: DataFrame, rates: DataFrame, *, seed: int, id_col: str, source_col: str
) -> DataFrame:
    rates = with_join_hint(rates.select("source", "rate"))
    doc_hash = F.xxhash64(F.lit(seed).cast("long"), docs[source_col], docs[id_col])
    uniform_sample = F.shiftrightunsigned(doc_hash, 64 - _RANDOM_BITS) / float(
        1 << _RANDOM_BITS
    )
    base_copies = F.floor(rates["rate"])
    num_copies = base_copies + (uniform_sample < rates["rate"] - base_copies).cast(
        "long"
    )
    sampled = docs.join(rates, docs[source_col].eqNullSafe(rates["source"])).filter(
        num_copies > 0
    )
    doc_cols = [
        docs[i] for i, name in enumerate(docs.columns) if name.lower() != "copy"
    ]
    return sampled.select(
        *doc_cols, F.explode(F.sequence(F.lit(0), num_copies - 1)).alias("copy")
    )


def _tokens_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Return the tokens allocated per unit of weight after redistributing the excess of sources that hit `cap`.

    Each iteration caps at least one more source and collects one row. It usually converges in a few iterations.
    """
    unit_tokens, num_capped = 0.0, None
    while True:
        flagged = sources.filter("weight > 0").withColumns(
            {"most": cap, "stops": F.col("weight") * unit_tokens >= cap}
        )
        stats = summarize(
            flagged,
            [],
            stopped="count_if(stops)",
            tokens="coalesce(sum(most) FILTER (WHERE stops), 0)",
            open_weight="sum(weight) FILTER (WHERE NOT stops)",
        ).first()
        if stats.stopped == num_capped or stats.open_weight is None:
            return unit_tokens
        unit_tokens = max(unit_tokens, (budget - stats.tokens) / stats.open_weight)
        num_capped = stats.stopped
