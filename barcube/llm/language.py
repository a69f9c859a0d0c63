"""Language identification for mixed-language texts.

A word's script narrows its candidates to the languages written in that script. Character n-gram
models score it for each candidate, and Viterbi decoding finds the best language per word, with a penalty
for every switch. A document's language is the one whose spans contain the most letters.

Training counts n-grams over all input documents into a fixed number of hash buckets per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcube.functions.columns import summarize
from barcube.llm.arrays import (
    chain,
    list_array,
    mix64,
    offsets,
    ragged_indices,
    struct_array,
)
from barcube.llm.text import LOWER, MARK, Characters, Words, text_udf, chunk_texts

UNDETERMINED = "und"

# The Unicode blocks of each script, as inclusive code point ranges. All other letters count as one extra script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 1
# A language is a candidate for each script that accounts for at least this fraction of its letters.
_MIN_SCRIPT_SHARE = 0.02
_MAX_ORDER = 4
_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Scores are fixed-point integers with this many units per nat, so that ties are exact.
_UNITS_PER_NAT = 64
_EXCLUDED_SCORE = -(1 << 40)
_VITERBI_BLOCK = 1024
_SCORES_PER_CHUNK = 4 << 20


def _script_table() -> np.ndarray:
    table = np.zeros(
        max(last for ranges in SCRIPT_RANGES.values() for _, last in ranges) + 2,
        np.uint8,
    )
    for script, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            table[first : last + 1] = script
    return table


_SCRIPT_OF = _script_table()


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    """Sorted by amount of training text, descending. Prediction ties go to the earlier language."""
    log_probabilities: np.ndarray
    """Indexed by language and n-gram bucket."""
    candidates: np.ndarray
    """Whether a language is written in a script, indexed by language and script."""


def fit_languages(
    docs: DataFrame, *, text_col: str = "text", language_col: str = "lang"
) -> LanguageModel:
    """Train a model on every row that has a language label and at least one letter.

    The model takes 128 kB per language, regardless of the amount of training text.
    """
    examples = docs.select(
        F.col(text_col).alias("text"),
        F.col(language_col).cast("string").alias("language"),
    )
    examples = examples.filter("language IS NOT NULL")
    counts = examples.mapInArrow(
        _count_partition, "language string, bucket int, count long"
    )
    counts = summarize(counts, ["language", "bucket"], count="sum(count)").toArrow()

    labels = pc.dictionary_encode(counts["language"].combine_chunks())
    table = np.zeros((len(labels.dictionary), _NUM_BUCKETS + _NUM_SCRIPTS), np.float32)
    table[labels.indices.to_numpy(), counts["bucket"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    languages = labels.dictionary.to_pylist()
    order = sorted(
        range(len(languages)),
        key=lambda i: (-table[i, _NUM_BUCKETS:].sum(), languages[i]),
    )
    ngram_counts = table[order, :_NUM_BUCKETS]
    letter_counts = table[order, _NUM_BUCKETS:]

    # Use the same smoothing floor for all languages, or one with little training text would win all unseen words.
    probabilities = (
        ngram_counts / ngram_counts.sum(axis=1, keepdims=True) + 0.01 / _NUM_BUCKETS
    )
    log_probabilities = np.round(
        np.log(probabilities) * _UNITS_PER_NAT / _MAX_ORDER
    ).astype(np.int16)
    candidates = letter_counts >= _MIN_SCRIPT_SHARE * letter_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel([languages[i] for i in order], log_probabilities, candidates)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    switch_penalty: float = 20.0,
    text_col: str = "text",
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans`, replacing any existing columns with those names.

    A span has zero-based `start` and `end` code point offsets and a `lang`. `switch_penalty` is in nats.
    `score` is the fraction of letters in spans of `lang_pred`, times its probability on those spans.

    A text that is null or has no letters is `und` with score 0, as is every text if the model has no
    languages. Words in a script that no language uses are merged into the surrounding span and add nothing to the
    score. Each row is labelled independently and without truncation. Empty input gives an empty result.
    """
    if switch_penalty < 0:
        raise ValueError("the switching penalty can't be negative")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    penalty = round(switch_penalty * _UNITS_PER_NAT)
    chunk_bytes = _SCORES_PER_CHUNK // max(len(model.languages), 1)

    def identify(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        return pa.concat_arrays(
            [
                _identify(local_model, chunk, penalty)
                for chunk in chunk_texts(texts, chunk_bytes)
            ]
        )

    spans_type = "array<struct<start: long, end: long, lang: string>>"
    result = text_udf(
        identify, f"struct<lang_pred: string, score: double, spans: {spans_type}>"
    )(text_col)
    return docs.withColumns(
        {name: result[name] for name in ("lang_pred", "score", "spans")}
    )


def viterbi_spans(scores: np.ndarray, penalty: int) -> list[tuple[int, int, int]]:
    """Return the best path through a languages-by-words score matrix as (start, end, language) word spans.

    The score for staying in a language is a cumulative sum, so a whole block of words is relaxed at once,
    with one extra iteration for every switch on the best paths through it.
    """
    should_switch = np.empty(scores.shape, bool)
    best_languages = np.empty(scores.shape[1], np.intp)
    initial_scores = np.zeros(len(scores), scores.dtype)
    for start in range(0, scores.shape[1], _VITERBI_BLOCK):
        block = slice(start, start + _VITERBI_BLOCK)
        prefix_sums = scores[:, block].cumsum(axis=1)
        score_offsets = np.empty_like(prefix_sums)
        score_offsets[:, 0] = initial_scores
        best_scores = (prefix_sums + initial_scores[:, None]).max(axis=0)
        while True:
            score_offsets[:, 1:] = best_scores[:-1] - penalty - prefix_sums[:, :-1]
            totals = prefix_sums + np.maximum.accumulate(score_offsets, axis=1)
            prev_best = best_scores
            best_scores = totals.max(axis=0)
            if (prev_best == best_scores).all():
                break
        should_switch[:, block], best_languages[block] = (
            totals < best_scores - penalty,
            totals.argmax(axis=0),
        )
        initial_scores = np.maximum(totals[:, -1], best_scores[-1] - penalty)

    # Backtrack: a span starts just after the last word where switching to its language scored higher than staying.
    spans = []
    end = scores.shape[1]
    switches = [row.tobytes() for row in should_switch]
    while end:
        language = int(best_languages[end - 1])
        start = switches[language].rfind(True, 0, end) + 1
        spans.append((start, end, language))
        end = start
    return spans[::-1]


def _identify(model: LanguageModel, texts: pa.Array, penalty: int) -> pa.Array:
    labels = pa.array([*model.languages, UNDETERMINED])
    words, scripts = _letter_words(
        texts if model.languages else pa.nulls(len(texts), pa.string())
    )
    scores = _word_scores(model, words, scripts)
    word_spans = [
        (text_start + first, text_start + end, language)
        for text_start, text_end in pairwise(words.bounds.tolist())
        for first, end, language in viterbi_spans(
            scores[:, text_start:text_end], penalty
        )
    ]
    first, end, languages = np.array(word_spans, np.int64).reshape(-1, 3).T
    start, stop = words.offsets_in_text(first, end - 1)
    spans = list_array(
        first.searchsorted(words.bounds),
        struct_array(start=start, end=stop, lang=labels.take(languages)),
    )

    text_ids = words.text_of[first]
    letter_counts = np.zeros((len(texts), len(labels)))
    scored_lengths = words.lengths * model.candidates.any(axis=0)[scripts]
    np.add.at(
        letter_counts, (text_ids, languages), np.add.reduceat(scored_lengths, first)
    )
    predicted = np.where(
        words.counts > 0, letter_counts.argmax(axis=1), len(model.languages)
    )

    log_likelihoods = np.zeros((len(texts), len(labels)))
    is_predicted = languages == predicted[text_ids]
    np.add.at(
        log_likelihoods[:, :-1],
        text_ids[is_predicted],
        np.add.reduceat(scores, first, axis=1, dtype=float).T[is_predicted],
    )
    log_ratios = (
        log_likelihoods - log_likelihoods[np.arange(len(texts)), predicted, None]
    )[:, :-1] / _UNITS_PER_NAT
    probability = 1 / np.exp(log_ratios.clip(max=0)).sum(axis=1).clip(1)
    coverage = letter_counts.max(axis=1) / words.per_text(words.lengths).clip(1)
    return struct_array(
        lang_pred=labels.take(predicted), score=coverage * probability, spans=spans
    )


def _word_scores(model: LanguageModel, words: Words, scripts: np.ndarray) -> np.ndarray:
    """Return a languages-by-words score matrix. Each distinct word is scored once."""
    distinct, vocab_ids = words.vocabulary()
    buckets, bounds = _ngram_buckets(words, distinct)
    has_known_script = model.candidates.any(axis=0)[scripts[distinct]]
    scores = np.tile(_EXCLUDED_SCORE * has_known_script, (len(model.languages), 1))
    for row, is_candidate, log_probs in zip(
        scores, model.candidates[:, scripts[distinct]], model.log_probabilities
    ):
        if is_candidate.any():
            char_scores = np.append(log_probs, np.int16(0))[buckets].sum(
                axis=0, dtype=np.int32
            )
            row[is_candidate] = np.add.reduceat(
                char_scores, bounds[:-1], dtype=np.int64
            )[is_candidate]
    return scores.take(vocab_ids, axis=1)


def _letter_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Tokenize texts into same-script runs of letters and their combining marks. Return the words and their scripts."""
    characters = Characters(texts)
    scripts = _SCRIPT_OF.take(characters.codes, mode="clip")
    in_word = characters.kinds >= LOWER
    marks = np.flatnonzero(characters.kinds == MARK)
    bases = np.maximum.accumulate(
        np.where(np.diff(marks, prepend=-2) > 1, marks - 1, -1)
    )
    in_word[marks], scripts[marks] = in_word[bases], scripts[bases]
    words = Words(characters, in_word, breaks=scripts != np.roll(scripts, 1))
    return words, scripts[words.starts]


def _ngram_buckets(
    words: Words, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets of the selected words, space-padded at both ends, and each word's column bounds.

    The matrix has one row per n-gram order and one column per character. N-grams that would cross into the
    previous word go to the sentinel bucket `_NUM_BUCKETS`.
    """
    padded_lengths = words.lengths[word_indices] + 2
    word, position = ragged_indices(padded_lengths)
    bounds = offsets(padded_lengths)
    letters = words.characters.folded[words.starts[word_indices][word] + position - 1]
    letters[bounds[:-1]] = letters[bounds[1:] - 1] = ord(" ")
    letters = ngram_hashes = mix64(letters.astype(np.uint64))
    buckets = np.empty((_MAX_ORDER, len(letters)), np.intp)
    for lookback, row in enumerate(buckets):
        row[:] = ngram_hashes >> 64 - _BUCKET_BITS
        row[position < lookback] = _NUM_BUCKETS
        ngram_hashes = chain(np.roll(ngram_hashes, 1), letters)
    return buckets, bounds


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each language's n-gram counts per bucket, followed by its letter counts per script in extra buckets."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            counts = totals.setdefault(language, np.zeros(_NUM_BUCKETS + _NUM_SCRIPTS))
            for texts in chunk_texts(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                words, scripts = _letter_words(texts)
                distinct, vocab_ids = words.vocabulary()
                buckets, bounds = _ngram_buckets(words, distinct)
                weights = np.repeat(
                    np.bincount(vocab_ids).astype(float), np.diff(bounds)
                )
                for row in buckets:
                    counts[:_NUM_BUCKETS] += np.bincount(
                        row, weights, _NUM_BUCKETS + 1
                    )[:_NUM_BUCKETS]
                counts[_NUM_BUCKETS:] += np.bincount(
                    scripts, words.lengths, _NUM_SCRIPTS
                )
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts).astype(np.int32)
        labels = pa.repeat(language, len(nonzero))
        yield pa.record_batch(
            {
                "language": labels,
                "bucket": nonzero,
                "count": counts[nonzero].astype(np.int64),
            }
        )
