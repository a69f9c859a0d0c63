"""A quality classifier trained only on trusted high-quality documents and the unlabelled corpus.

It uses a text's surface features and its number of bigrams that are unlikely in trusted text (see `neighbours`).
It has no vocabulary features, so it isn't biased towards the topics of the trusted set. Training covers all
documents: they are grouped and counted by their quantized features, and `positive_unlabelled` iterates over
those counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcube.functions.columns import summarize
from barcube.llm.arrays import list_array, window_hashes
from barcube.llm.neighbours import count_unlikely, unlikely_pairs
from barcube.llm.positive_unlabelled import Classifier, fit_classifier
from barcube.llm.text import (
    DIGIT,
    PUNCTUATION,
    SYMBOL,
    UPPER,
    Characters,
    Words,
    text_udf,
)
from barcube.operators.joins import with_join_hint, bloom_filter_join

FEATURES = (
    "upper_case_words",
    "numbers",
    "short_words",
    "overlong_words",
    "stuttered_words",
    "repeated_phrases",
    "symbols",
    "punctuation",
    "doubled_signs",
    "line_breaks",
    "brevity",
)
_QUANTIZATION_STEPS = 16
# Added to each text's word count so that very short texts don't produce extreme rates.
_SMOOTHING_WORDS = 4
# Allow a few unlikely pairs of each kind, since any text may have some in a name or a notice.
_TOLERATED_PAIRS = 4
# Per-word rates of unlikely letter, word and shape pairs at which a text is considered pure noise.
_NOISE_LEVELS = np.array([1, 0.2, 0.2])


@dataclass(frozen=True)
class QualityModel:
    unlikely: np.ndarray
    """The `unlikely_pairs` table built from the trusted texts."""
    classifier: Classifier

    @property
    def prior(self) -> float:
        return self.classifier.prior


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    prior: float | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a quality model, using documents whose ids are in `trusted` as positives and all documents as unlabelled.

    `prior` is the fraction of high-quality documents in `docs`, and is estimated if not provided. Null, duplicate
    and unmatched ids in `trusted` have no effect. If there are no trusted documents, every text passes.
    """
    positives = with_join_hint(
        trusted.select(F.col(id_col).alias("id"), F.lit(1).alias("trusted")).distinct()
    )
    unlikely = unlikely_pairs(
        bloom_filter_join(docs, docs[id_col], positives.select("id"), "semi").select(
            text_col
        )
    )
    num_features = len(FEATURES) + len(unlikely)

    def extract_features(texts: pa.Array) -> pa.Array:
        return list_array(
            np.arange(len(texts) + 1) * num_features,
            text_features(texts, unlikely).ravel(),
        )

    features_udf = text_udf(extract_features, "array<float>")
    doc_features = docs.select(
        F.col(id_col).alias("id"), features_udf(text_col).alias("features")
    )
    counts = summarize(
        doc_features.join(positives, "id", "left"),
        ["features"],
        positives="count(trusted)",
        unlabelled="count(*)",
    )
    return QualityModel(unlikely, fit_classifier(counts, num_features, prior))


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add or replace a `score` column with the probability that the text is high quality.

    A null text is scored like an empty one, on the brevity feature alone. Each row is scored independently
    on its full text, without truncation. Empty input returns no rows.
    """
    return docs.withColumn("score", _score_column(model, text_col))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.7,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Filter `docs` to the rows that score at least `threshold`, keeping all columns."""
    return docs.filter(_score_column(model, text_col) >= threshold)


def _score_column(model: QualityModel, text_col: str) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.classifier.probabilities(text_features(texts, model.unlikely))
        )

    return text_udf(score_batch, "double")(text_col)


def text_features(texts: pa.Array, unlikely: np.ndarray) -> np.ndarray:
    """Return each text's per-word rates of `FEATURES` and unlikely pairs by kind, capped at 1 and quantized to 1/16."""
    words = Words(Characters(texts))
    noise = (count_unlikely(words, unlikely) - _TOLERATED_PAIRS).clip(0) / _NOISE_LEVELS
    rates = (
        np.column_stack([*_form_counts(words), noise])
        / (words.counts + _SMOOTHING_WORDS)[:, None]
    )
    return (
        np.round(rates.clip(max=1) * _QUANTIZATION_STEPS) / _QUANTIZATION_STEPS
    ).astype(np.float32)


def _form_counts(words: Words) -> list[np.ndarray]:
    characters = words.characters
    kinds, codes = characters.kinds, characters.codes
    first_char_kinds = kinds[words.starts]
    special_positions = np.flatnonzero((kinds == PUNCTUATION) | (kinds == SYMBOL))

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(positions.searchsorted(characters.bounds))

    counts = {
        "upper_case_words": words.per_text(
            (first_char_kinds == UPPER) & (kinds[words.starts + 1] == UPPER)
        ),
        "numbers": words.per_text(first_char_kinds == DIGIT),
        "short_words": words.per_text(words.lengths <= 3),
        "overlong_words": words.per_text(words.lengths > 24),
        "stuttered_words": words.per_text(
            (words.hashes == np.roll(words.hashes, 1)) & words.has_predecessor()
        ),
        "repeated_phrases": _repeated_trigrams(words),
        "symbols": count_per_text(
            special_positions[kinds[special_positions] == SYMBOL]
        ),
        "punctuation": count_per_text(
            special_positions[kinds[special_positions] == PUNCTUATION]
        ),
        "doubled_signs": count_per_text(
            special_positions[codes[special_positions] == codes[special_positions + 1]]
        ),
        "line_breaks": count_per_text(np.flatnonzero(codes == ord("\n"))) - 1,
        "brevity": np.full(len(words.counts), _SMOOTHING_WORDS),
    }
    return [counts[name] for name in FEATURES]


def _repeated_trigrams(words: Words) -> np.ndarray:
    """Count the word trigrams in each text that duplicate an earlier trigram in the same text."""
    text_bits = len(words.counts).bit_length()
    keys = (window_hashes(words.hashes, 3) << text_bits) | words.text_of.view(np.uint64)
    keys = np.sort(keys[words.remaining() >= 3])
    repeat_text_ids = keys[1:][keys[1:] == keys[:-1]] & (1 << text_bits) - 1
    return np.bincount(repeat_text_ids.view(np.int64), minlength=len(words.counts))
