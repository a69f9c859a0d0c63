"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF is trained on word-level labels. These come from annotated spans or, when only document labels are
available, from cues: words and stems that discriminate toxic from clean documents. Scoring runs
forward-backward over each full text. Words that are likely toxic form the spans, and a logistic calibration
model maps the marginals to a document score. Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcube.llm.arrays import list_array, offsets, run_bounds, sigmoid, struct_array
from barcube.llm.crf import Tagger, fit_tagger, spelling_features
from barcube.llm.optimize import minimize
from barcube.llm.sampling import (
    fit_on_executor,
    labelled_sample,
    limit_bytes_per_stratum,
)
from barcube.llm.text import Characters, Words, text_udf

_RESULT_SCHEMA = "struct<score: double, spans: array<struct<start: long, end: long, probability: double>>>"
# Thresholds for selecting a word or stem as a cue: its log-likelihood ratio against the base rate, its odds
# of occurring in toxic documents relative to the base rate, and the net number of documents it explains.
_MIN_EVIDENCE = 8.0
_MIN_ODDS_RATIO = 5.0
_MIN_GAIN = 0.35
_MISS_COST = 0.05
_BACKGROUND_PROBABILITY = 0.02
_CALIBRATION_PENALTY = 0.1
# Fallback calibration weights, used when a class is missing and calibration cannot be fitted.
_MAX_MARGINAL_WEIGHTS = np.array([-8.0, 16.0, 0.0, 0.0])


@dataclass(frozen=True)
class ToxicityModel:
    tagger: Tagger
    curve: np.ndarray
    """Logistic regression coefficients for the output of `_document_features`."""


@dataclass(frozen=True)
class _Labels:
    toxic_words: np.ndarray
    toxic_texts: np.ndarray
    weights: np.ndarray
    """Sample weights: the number of labelled documents that each sampled text represents."""


def fit_on_documents(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 4000,
    max_bytes: int = 2_500_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on document-level labels: 1 for toxic, 0 for clean, anything else for unknown.

    The model is fitted on a sample of at most `max_rows` texts and `max_bytes` of text per class.
    If either class has no examples, the model finds no spans and scores every text near 0.
    """
    sample = labelled_sample(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
        labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")),
        max_rows,
        max_bytes,
    )
    return _fit(sample, _labels_from_documents)


def fit_on_spans(
    examples: DataFrame,
    *,
    max_rows: int = 20_000,
    max_bytes: int = 5_000_000,
    text_col: str = "text",
    spans_col: str = "spans",
) -> ToxicityModel:
    """Fit a model on texts with arrays of toxic (`start`, `end`) spans, given as zero-based code point offsets.

    The model is fitted on a sample of at most `max_rows` texts and `max_bytes` of text. A word is
    toxic if it starts inside a span. Null texts and offsets are ignored.
    """
    sample = examples.select(
        F.col(text_col).alias("text"), F.col(spans_col).alias("spans")
    )
    sample = (
        sample.filter("text IS NOT NULL")
        .orderBy(F.xxhash64("text", "spans"))
        .limit(max_rows)
    )
    sample = sample.selectExpr(
        "text", "filter(spans, span -> span.start < span.end) AS spans"
    )
    return _fit(limit_bytes_per_stratum(sample, "0", max_bytes), _labels_from_spans)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add or replace the `score` (0 to 1) and `spans` columns.

    Each span has zero-based code point offsets `start` and `end`, and the maximum marginal `probability` of
    its words. A text that is null or has no words scores 0. Rows are scored independently and without
    truncation. Empty input returns an empty DataFrame.
    """
    result = _toxicity_column(docs, model, text_col)
    return docs.withColumns({"score": result["score"], "spans": result["spans"]})


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, with the schema unchanged."""
    return docs.filter(_toxicity_column(docs, model, text_col)["score"] < threshold)


def _toxicity_column(docs: DataFrame, model: ToxicityModel, text_col: str) -> Column:
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(vars(model.tagger))
    coefficients = model.curve

    def score(texts: pa.Array) -> pa.Array:
        words = Words(Characters(texts))
        marginals = Tagger(**broadcast_tagger.value).marginals(words)
        scores = sigmoid(_document_features(words, marginals) @ coefficients) * (
            words.counts > 0
        )
        return struct_array(score=scores, spans=_extract_spans(words, marginals))

    return text_udf(score, _RESULT_SCHEMA)(text_col)


def _document_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Compute per-text features: intercept, max marginal, and log1p of the expected toxic word count and density.

    Marginals at or below the background probability are ignored, so length alone never makes a text toxic.
    """
    candidate_idx = np.flatnonzero(marginals > _BACKGROUND_PROBABILITY)
    max_marginals = np.zeros(len(words.counts))
    np.maximum.at(max_marginals, words.text_of[candidate_idx], marginals[candidate_idx])
    expected_counts = np.bincount(
        words.text_of[candidate_idx], marginals[candidate_idx], len(max_marginals)
    )
    density = expected_counts / (1 + words.counts / 100)
    return np.column_stack(
        [
            np.ones(len(max_marginals)),
            max_marginals,
            np.log1p(expected_counts),
            np.log1p(density),
        ]
    )


def _extract_spans(words: Words, marginals: np.ndarray) -> pa.ListArray:
    toxic_idx = np.flatnonzero(marginals >= 0.5)
    runs = run_bounds(toxic_idx - np.arange(len(toxic_idx)), words.text_of[toxic_idx])
    first_idx = toxic_idx[runs[:-1]]
    last_idx = toxic_idx[runs[1:] - 1]
    start, end = words.offsets_in_text(first_idx, last_idx)
    spans = struct_array(
        start=start,
        end=end,
        probability=np.maximum.reduceat(marginals[toxic_idx], runs[:-1]),
    )
    return list_array(first_idx.searchsorted(words.bounds), spans)


def _fit(
    sample: DataFrame, label_fn: Callable[[Words, pa.RecordBatch], _Labels]
) -> ToxicityModel:
    def fit(batch: pa.RecordBatch) -> tuple[dict, np.ndarray] | None:
        words = Words(Characters(batch["text"]))
        labels = label_fn(words, batch)
        if not labels.toxic_words.any():
            return None
        tagger = fit_tagger(words, labels.toxic_words)
        return vars(tagger), _fit_calibration(
            _document_features(words, tagger.marginals(words)), labels
        )

    tagger_params, coefficients = fit_on_executor(sample, fit) or (
        vars(Tagger.untrained()),
        _MAX_MARGINAL_WEIGHTS,
    )
    return ToxicityModel(Tagger(**tagger_params), coefficients)


def _fit_calibration(features: np.ndarray, labels: _Labels) -> np.ndarray:
    is_toxic = labels.toxic_texts
    weights = labels.weights / labels.weights.mean()
    if is_toxic.all():
        return _MAX_MARGINAL_WEIGHTS

    def log_loss(coef: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coef
        loss = (
            weights @ (np.logaddexp(0, logits) - is_toxic * logits)
            + _CALIBRATION_PENALTY * (coef @ coef) / 2
        )
        return (
            loss,
            (weights * (sigmoid(logits) - is_toxic)) @ features
            + _CALIBRATION_PENALTY * coef,
        )

    return minimize(log_loss, np.zeros(features.shape[1]), max_steps=200)


def _labels_from_spans(words: Words, sample: pa.RecordBatch) -> _Labels:
    in_span = np.zeros(len(words), bool)
    for text_idx, spans in enumerate(sample["spans"].to_pylist()):
        word_slice = slice(*words.bounds[text_idx : text_idx + 2])
        starts = words.starts[word_slice] - words.characters.bounds[text_idx]
        for span in spans or ():
            in_span[word_slice] |= (starts >= span["start"]) & (starts < span["end"])
    return _Labels(in_span, words.per_text(in_span) > 0, np.ones(len(sample)))


def _labels_from_documents(words: Words, sample: pa.RecordBatch) -> _Labels:
    is_toxic = sample["positive"].to_numpy(zero_copy_only=False)
    weights = sample["class_size"].to_numpy() / np.where(
        is_toxic, is_toxic.sum(), (~is_toxic).sum()
    )
    clean_weight = weights[~is_toxic].max(initial=1) / weights[is_toxic].max(initial=1)
    return _Labels(_label_cue_words(words, is_toxic, clean_weight), is_toxic, weights)


def _label_cue_words(
    words: Words, is_toxic: np.ndarray, clean_weight: float
) -> np.ndarray:
    """Infer word labels from document labels by marking words in toxic documents that equal or start with a cue.

    Cues are selected greedily, strongest first, and each labelled word halves its document's residual (the
    toxicity still unexplained). A cue must cover enough residual to offset the clean documents that contain it,
    weighted by `clean_weight`. This rejects words that merely co-occur with insults.
    """
    word_labels = np.zeros(len(words), bool)
    in_toxic_text = is_toxic[words.text_of]
    if in_toxic_text.all() or not in_toxic_text.any():
        return word_labels
    _, word_ids = words.vocabulary()
    word_order = np.argsort(word_ids)
    word_bounds = offsets(np.bincount(word_ids))

    residuals = is_toxic.astype(float)
    for cue_word_ids in _candidate_cues(words, is_toxic, clean_weight):
        positions = np.concatenate(
            [word_order[word_bounds[i] : word_bounds[i + 1]] for i in cue_word_ids]
        )
        text_idx, counts = np.unique(
            words.text_of[positions[~word_labels[positions]]], return_counts=True
        )
        gain = (
            residuals[text_idx].sum()
            - _MISS_COST * clean_weight * (~is_toxic[text_idx]).sum()
        )
        toxic_positions = positions[in_toxic_text[positions]]
        if gain >= _MIN_GAIN and word_labels[toxic_positions].mean() < 0.5:
            word_labels[toxic_positions] = True
            residuals[text_idx] *= 0.5**counts
    return word_labels


def _candidate_cues(
    words: Words, is_toxic: np.ndarray, clean_weight: float
) -> list[np.ndarray]:
    """Return the vocabulary ids matching each word or stem strongly associated with toxic texts, best cue first.

    A high-precision cue outranks a broader one that also matches harmless words. A word is counted at most once
    per text and once per (preceding word, class) pair, so near-duplicate texts add no evidence.
    """
    vocabulary, word_ids = words.vocabulary()
    _, unique_bigram_idx = np.unique(
        words.pair_hashes() + is_toxic[words.text_of], return_index=True
    )
    word_text_keys = np.sort(
        word_ids[unique_bigram_idx] * len(is_toxic) + words.text_of[unique_bigram_idx]
    )
    vocab_idx, text_idx = np.divmod(
        word_text_keys[run_bounds(word_text_keys)[:-1]], len(is_toxic)
    )
    base_rate = is_toxic[text_idx].mean()
    toxic_freq = np.bincount(vocab_idx, is_toxic[text_idx])
    clean_freq = np.bincount(vocab_idx, ~is_toxic[text_idx])
    candidates = []
    for hashes in spelling_features(words, vocabulary):
        cue_hashes, word_to_cue = np.unique(hashes, return_inverse=True)
        toxic_counts, clean_counts = np.bincount(word_to_cue, toxic_freq), np.bincount(
            word_to_cue, clean_freq
        )
        log_likelihood_ratio = sum(
            count * np.log(count.clip(1) / ((toxic_counts + clean_counts) * prior))
            for count, prior in (
                (toxic_counts, base_rate),
                (clean_counts, 1 - base_rate),
            )
        )
        meets_odds_ratio = (
            toxic_counts * (1 - base_rate) >= _MIN_ODDS_RATIO * clean_counts * base_rate
        )
        for cue in np.flatnonzero(
            meets_odds_ratio
            & (log_likelihood_ratio >= _MIN_EVIDENCE)
            & (cue_hashes != 0)
        ):
            precision = toxic_counts[cue] / (
                toxic_counts[cue] + clean_weight * clean_counts[cue]
            )
            candidates.append(
                (
                    log_likelihood_ratio[cue] * precision**2,
                    np.flatnonzero(word_to_cue == cue),
                )
            )
    return [
        cue_word_ids
        for _, cue_word_ids in sorted(candidates, key=lambda candidate: -candidate[0])
    ]
