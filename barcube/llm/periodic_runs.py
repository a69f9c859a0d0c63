"""Detect and collapse periodic repetition in text, as seen in degenerate model output.

A *run* is a span of words that is at least twice as long as its smallest period and cannot be extended
in either direction. One rotation of its period is a Lyndon word, and under one of two opposite word orderings
it is the longest Lyndon word starting at that position (Bannai et al., "The Runs Theorem", 2017). Each position
therefore yields two candidate periods. The `suffix_trees` of the text and its reverse determine how far
each candidate extends to the right and left, which finds all runs of any period in one pass.

Each text is processed whole and independently, without a shuffle. A task needs about 550 bytes per word of its
longest text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcube.functions.columns import derive
from barcube.llm.arrays import list_array, offsets, struct_array
from barcube.llm.suffix_trees import LongestCommonExtensions
from barcube.llm.text import as_bytes, text_udf

MIN_RUN_WORDS = 12
_WORD_PATTERN = re.compile(rb"(\S+)")
_RESULT_SCHEMA = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: binary>"


def find_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS, *, text_col: str = "text"
) -> DataFrame:
    """Add the `runs` of at least `min_words` words and the `collapsed` text, replacing columns with those names.

    Words are split on ASCII whitespace and compared exactly. Each run has a zero-based `start`, a `length`
    and a `period`, all measured in words. Runs may overlap and are sorted by start, then period.
    `collapsed` drops the words after the first period of each run and joins the rest with single spaces.

    A null or blank text has no runs and collapses to ''. The row count is preserved, including for empty input.
    """

    def detect_runs(texts: pa.Array) -> pa.Array:
        runs_per_text, collapsed = [], []
        for words in map(bytes.split, as_bytes(texts)):
            runs_per_text.append(runs := find_word_runs(words, min_words))
            collapsed.append(
                b" ".join(
                    compress(words, _keep_mask(runs, len(words)))
                    if len(runs)
                    else words
                )
            )
        start, length, period = np.concatenate(runs_per_text).T
        runs = list_array(
            offsets([len(r) for r in runs_per_text]),
            struct_array(start=start, length=length, period=period),
        )
        return struct_array(runs=runs, collapsed=pa.array(collapsed, pa.binary()))

    result = text_udf(detect_runs, _RESULT_SCHEMA)(text_col)
    return docs.withColumns(
        {"runs": result["runs"], "collapsed": result["collapsed"].cast("string")}
    )


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS, *, text_col: str = "text"
) -> DataFrame:
    """Remove the words that `find_runs` collapses from each text, and add or replace their count, `words_cut`.

    Each word is removed with its leading whitespace. All other bytes are preserved, including line breaks and
    indentation, and a text without runs is unchanged even if null, blank or very long. New repeats created by
    the removal are left in place. The row count is preserved, including for empty input.
    """

    def strip_repeats(texts: pa.Array) -> pa.Array:
        cleaned_texts, removed_counts = [], []
        for text in as_bytes(texts):
            words, keep_mask = text.split(), []
            if len(runs := find_word_runs(words, min_words)):
                keep_mask = _keep_mask(runs, len(words))
                separators = _WORD_PATTERN.split(text)[::2]
                text = (
                    b"".join(compress(map(bytes.__add__, separators, words), keep_mask))
                    + separators[-1]
                )
            cleaned_texts.append(text)
            removed_counts.append(keep_mask.count(False))
        return struct_array(
            text=pa.array(cleaned_texts, pa.binary()),
            words=pa.array(removed_counts, pa.int64()),
        )

    result = text_udf(strip_repeats, "struct<text: binary, words: long>")(text_col)
    text = F.when(result["words"] > 0, result["text"].cast("string")).otherwise(
        F.col(text_col)
    )
    return docs.withColumns({text_col: text, "words_cut": result["words"]})


def run_report(
    docs: DataFrame,
    min_words: int = MIN_RUN_WORDS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `n_runs`, longest run and checksums of the `find_runs` output.

    Ties for the longest run go to the first. If there are no runs, `start`, `length`, `period` and
    `exponent_milli` (length / period, in thousandths) are null. `runs_sha256` hashes one
    `start,length,period` line per run, and `collapsed_sha256` hashes the collapsed text.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ranked_expr = "transform(runs, run -> struct(-run.length AS rank, run))"
    lines_expr = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    report = derive(
        find_runs(texts, min_words), longest=f"array_min({ranked_expr}).run"
    ).selectExpr(
        "id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join({lines_expr}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
    return report.withColumnRenamed("id", id_col)


def find_word_runs(words: Sequence[bytes], min_words: int) -> np.ndarray:
    """Return the runs in `words` as (start, length, period) rows, sorted by start, then period."""
    if len(words) < max(min_words, 2):
        return np.empty((0, 3), np.int64)
    word_ids = list(map({}.setdefault, words, count(1)))
    forward = LongestCommonExtensions(word_ids)
    backward = LongestCommonExtensions(word_ids[::-1])
    starts, ends = _lyndon_words(forward.ranks)
    left_extensions = backward.lengths(len(words) - starts, len(words) - ends)
    periods = ends - starts
    lengths = left_extensions + periods + forward.lengths(starts, ends)
    # A run has a Lyndon root in every period. Keep only the first to avoid duplicates.
    matches = np.flatnonzero(
        (lengths >= np.maximum(2 * periods, min_words)) & (left_extensions < periods)
    )
    runs = np.column_stack(
        [starts[matches] - left_extensions[matches], periods[matches], lengths[matches]]
    )
    return (np.unique(runs, axis=0) if len(runs) > 1 else runs)[:, [0, 2, 1]]


def _lyndon_words(ranks: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the longest Lyndon word at each position, under both orderings.

    Such a word ends where the next smaller suffix starts. Under one ordering that is the very next position,
    so only the other needs a search, which skips over the Lyndon words already found.
    """
    size = len(ranks) - 1
    next_smaller = list(range(1, size + 2))
    next_greater = list(range(1, size + 2))
    for start in range(size - 1, -1, -1):
        rank, end = ranks[start], start + 1
        if ranks[end] > rank:
            while ranks[end] > rank:
                end = next_smaller[end]
            next_smaller[start] = end
        else:
            while end < size and ranks[end] < rank:
                end = next_greater[end]
            next_greater[start] = end
    return np.tile(np.arange(size), 2), np.array(
        next_smaller[:size] + next_greater[:size]
    )


def _keep_mask(runs: np.ndarray, size: int) -> list[bool]:
    start, length, period = runs.T
    coverage_deltas = np.bincount(start + period, minlength=size + 1) - np.bincount(
        start + length, minlength=size + 1
    )
    return (coverage_deltas.cumsum() == 0).tolist()
