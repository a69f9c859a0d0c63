"""Licence scanning with a positional index of rare words, in pure Spark SQL.

The index stores each template's words, their positions, and their inverse document frequency
(IDF) in the corpus. A file is joined to the templates whose rarest required word it contains. For each
such template, the highest-IDF words present in the file are located, and every occurrence implies a
candidate start position. Each start is scored by the postings that align with it, and the required key
phrases are then verified in a window around it.

One pass over the texts computes `word_frequencies`, and a second matches. With precomputed frequencies, a scan
reads each text once. Only match results are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcube.functions.columns import derive, summarize
from barcube.llm.license_templates import BASE_PHRASES, NOTICES, Template
from barcube.operators.joins import with_join_hint

TEMPLATES = (*BASE_PHRASES, *NOTICES)
# Words are never empty, so the empty string is a safe sentinel for counting all files in the same pass.
_WILDCARD = ""


def word_frequencies(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return each template `word` with the number of `files` containing it. The empty word holds the total file count.

    Every row counts as a file, including duplicates and null texts. For empty input all counts are 0. Results
    from several batches can be unioned, because `scan_licenses` sums the counts.
    """
    vocabulary = F.lit(
        _collect_vocabulary(_parse_templates(docs.sparkSession, templates))
    ).cast("array<string>")
    files = docs.select(F.coalesce(text_col, F.lit("")).alias("text"))
    matched_words = F.array_append(
        F.array_intersect(F.expr(_words("text")), vocabulary), _WILDCARD
    )
    occurrences = files.select(
        F.explode(matched_words).alias("word"), F.lit(1).alias("files")
    )
    one_row = docs.sparkSession.range(1, numPartitions=1)
    zero_counts = one_row.select(
        F.explode(F.array_append(vocabulary, _WILDCARD)), F.lit(0)
    )
    return summarize(occurrences.union(zero_counts), ["word"], files="sum(files)")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    frequencies: DataFrame | None = None,
    rare_words: int = 3,
    min_score: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with the licences found anywhere in its text.

    Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lower-cased. Word positions
    are zero-based. The id column is followed by:

    - `n_words`;
    - `n_base`, the number of base phrase matches, `first_word` and `last_word`, the start positions of the
      first and last of them (null if there are none), and their `base_labels`;
    - `labels` of base phrases and notices, deduplicated, sorted and comma-separated like `base_labels`;
    - `score`, the highest fraction of a template's IDF matched in position, or 0. A notice must reach `min_score`;
    - `matches`, each with its `word`, `label` and `score`.

    The IDF comes from `frequencies`, which defaults to the `word_frequencies` of `docs`. Raises `ValueError` if
    it was computed for other templates and is missing any template words.

    Null texts are treated as empty. Rows are deduplicated by id and text; different texts with the same id get
    separate rows. Other columns are ignored regardless of their names. Empty input gives an empty result.
    """
    files = docs.select(
        F.col(id_col).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    files = files.selectExpr(
        "doc", "xxhash64(text) AS text_hash", f"{_words('text')} AS words"
    )
    if frequencies is None:
        frequencies = word_frequencies(docs, templates, text_col=text_col)
    index = with_join_hint(
        _index_templates(_parse_templates(docs.sparkSession, templates), frequencies)
    )

    join_keys = F.lit(
        sorted({row.gate for row in index.select("gate").collect()})
    ).cast("array<string>")
    probes = files.withColumn(
        "gate", F.explode_outer(F.array_intersect("words", join_keys))
    )
    candidates = probes.join(index, "gate", "left")
    for step in _matching_steps(rare_words, min_score):
        candidates = derive(candidates, **step)

    doc_matches = summarize(
        candidates,
        ["doc", "text_hash", "bigint(size(words)) AS n_words"],
        matches="array_sort(flatten(collect_set(matches)))",
    )
    result = derive(doc_matches, base="filter(matches, m -> m.is_base)").selectExpr(
        "doc",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
        "transform(matches, m -> struct(m.word, m.label, m.score)) AS matches",
    )
    return result.withColumnRenamed("doc", id_col)


def _words(text: str) -> str:
    lowered = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return rf"regexp_extract_all({lowered}, r'[a-z0-9\x80-\x{{10FFFF}}]+', 0)"


def _parse_templates(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """Tokenize each distinct template into word arrays for its text (`wording`) and required `phrases`."""
    templates_json = json.dumps(
        [asdict(template) for template in dict.fromkeys(templates)]
    )
    rows = F.from_json(
        F.lit(templates_json),
        "array<struct<label: string, text: string, key_phrases: array<string>>>",
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(rows).alias("template", "t"))
        .selectExpr(
            "template",
            "t.label",
            "size(t.key_phrases) = 0 AS is_base",
            f"{_words('t.text')} AS wording",
            f"transform(IF(size(t.key_phrases) = 0, array(t.text), t.key_phrases), p -> {_words('p')}) AS phrases",
        )
    )


def _collect_vocabulary(templates: DataFrame) -> list[str]:
    return sorted(
        {word for row in templates.select("wording").collect() for word in row.wording}
    )


def _index_templates(templates: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Add each template's `postings`, sorted rarest first, and its join key `gate`, the rarest word in its phrases."""
    required_words = [_WILDCARD, *_collect_vocabulary(templates)]
    counts = dict(
        summarize(
            frequencies.filter(F.col("word").isin(required_words)),
            ["word"],
            files="sum(files)",
        ).collect()
    )
    if missing := [word for word in required_words if word not in counts]:
        raise ValueError(
            f"the frequencies were counted for other templates, and lack words such as {missing[:3]}"
        )
    doc_frequencies = F.from_json(F.lit(json.dumps(counts)), "map<string, long>")

    def build_posting(word, position):
        idf = F.log((counts[_WILDCARD] + 2) / (F.element_at(doc_frequencies, word) + 1))
        return F.struct(
            (1 + idf).alias("idf"), word.alias("word"), position.alias("position")
        )

    index = templates.withColumn(
        "postings", F.sort_array(F.transform("wording", build_posting), asc=False)
    )
    index = derive(
        index, gate="get(array_intersect(postings.word, flatten(phrases)), 0)"
    )
    return index.filter("gate IS NOT NULL").drop("wording")


def _matching_steps(rare_words: int, min_score: float) -> list[dict[str, str]]:
    """Return the column expressions that, applied in order, compute a template's `matches` in a file's `words`."""
    occurrences = "array_compact(transform(words, (word, at) -> IF(array_contains(rarest, word), at, NULL)))"
    implied_starts = (
        "transform(filter(postings, p -> p.word = words[at]), p -> at - p.position)"
    )
    matched_idf = "aggregate(postings, 0D, (sum, p) -> sum + IF(get(words, start + p.position) = p.word, p.idf, 0))"
    total_idf = "aggregate(postings, 0D, (sum, p) -> sum + p.idf)"
    window_start = "greatest(a.start - slack, 0)"
    window = f"slice(words, {window_start} + 1, a.start + size(postings) + slack - {window_start})"
    has_phrases = f"forall(phrases, phrase -> contains({_join_padded(window)}, {_join_padded('phrase')}))"
    # An edit inside a notice shifts its later words. Keep only the best nearby alignment to avoid double counting.
    has_better_match = """exists(slice(verified, greatest(n - slack, 0) + 1, 2 * slack + 1), b ->
        abs(b.start - a.start) <= slack AND (b.score > a.score OR b.score = a.score AND b.start < a.start))"""
    match = "struct(bigint(greatest(a.start, 0)) AS word, label, a.score, is_base, template)"
    return [
        {
            "rarest": f"array_append(slice(array_intersect(postings.word, words), 1, {rare_words}), gate)",
            "slack": "IF(is_base, 0, 1 + int(size(postings) / 4))",
        },
        {
            "starts": f"IF(rarest IS NULL, NULL, array_distinct(flatten(transform({occurrences}, at -> {implied_starts}))))"
        },
        {
            "aligned": f"transform(array_sort(starts), start -> struct(start, {matched_idf} / {total_idf} AS score))"
        },
        {
            "verified": f"filter(aligned, a -> a.score >= least({min_score}, 1) AND {has_phrases})"
        },
        {
            "matches": f"transform(filter(verified, (a, n) -> NOT {has_better_match}), a -> {match})"
        },
    ]


def _join_padded(words: str) -> str:
    return f"concat(' ', array_join({words}, ' '), ' ')"
