"""Tests for quality scoring. The low-quality texts are deliberately corrupted prose."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from barcube.llm import positive_unlabelled
from barcube.llm.positive_unlabelled import fit_classifier
from barcube.llm.quality import (
    FEATURES,
    drop_low_quality,
    fit_quality,
    score_quality,
    text_features,
)
from tests.comparing import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_prose,
    with_conflicting_columns,
    words,
)


def generate_low_quality_text(seed):
    tokens = words(80, seed)
    return [" | ".join(tokens), "!! ".join(tokens).upper(), " ".join(tokens[:1] * 80)][
        seed % 3
    ]


def test_detects_low_quality_text_without_negative_labels(spark):
    docs = make_df(
        spark,
        (
            (
                doc,
                (
                    generate_low_quality_text(doc)
                    if doc % 5 == 0
                    else generate_prose(80, doc)
                ),
            )
            for doc in range(1500)
        ),
    )
    docs = with_conflicting_columns(docs, "id", "features", "trusted", "score")
    trusted = make_df(
        spark,
        [(doc,) for doc in [*range(1, 900, 5), *range(2, 900, 5), 1, None, -1]],
        "doc_id long",
    )
    model = fit_quality(docs, trusted)
    assert model.prior == pytest.approx(0.8, abs=0.02)
    filtered = drop_low_quality(docs.filter("doc_id >= 900"), model)
    assert rows_of(filtered, "doc_id", "score") == [
        (doc, "extra") for doc in range(900, 1500) if doc % 5
    ]

    text_with_noisy_suffix = generate_prose(20_000, "start") + " | x" * 100_000
    texts = [*EDGE_CASE_TEXTS, generate_prose(200_000, "long"), text_with_noisy_suffix]
    scores = [
        score
        for _, score in rows_of(
            score_quality(make_df(spark, enumerate(texts)), model), "doc_id", "score"
        )
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[-2] > 0.7 > scores[-1]


@pytest.mark.parametrize(
    "prior",
    [0.5, 0.8],
    ids=["true prior", "prior that makes the negative risk negative"],
)
def test_fitted_weights_locally_minimize_non_negative_risk(spark, prior):
    rng = np.random.default_rng(0)
    positives = rng.normal(0, 0.2, (200, 2))
    unlabelled = np.vstack(
        [rng.normal(0, 0.2, (200, 2)), rng.normal(0.5, 0.2, (200, 2))]
    )
    rows = [
        *((row, 1, 0) for row in positives.tolist()),
        *((row, 0, 1) for row in unlabelled.tolist()),
    ]
    examples = make_df(
        spark, rows, "features array<double>, positives long, unlabelled long"
    ).coalesce(1)
    weights = fit_classifier(examples, 2, prior).weights

    def compute_risk(weights):
        positive_logits, unlabelled_logits = (
            weights[0] + features @ weights[1:] for features in (positives, unlabelled)
        )
        negative_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, positive_logits).mean()
        )
        return (
            prior * np.logaddexp(0, -positive_logits).mean()
            + max(0, negative_risk)
            + 3e-4 * weights[1:] @ weights[1:]
        )

    assert (
        compute_risk(weights)
        <= min(compute_risk(weights + rng.normal(0, 0.1, 3)) for _ in range(2000))
        + 1e-4
    )


def test_rejects_prose_like_noise_and_matches_reference_gradient_descent(spark):
    rng = random.Random(0)
    clean_texts = [generate_prose(90, doc) for doc in range(800)]
    consonant_texts = [
        re.sub(r"[a-z]", lambda _: rng.choice("bdfghklmnprstvw"), text)
        for text in clean_texts[:50]
    ]
    shuffled_texts = [
        " ".join(rng.sample(text.split(), 90)) for text in clean_texts[:50]
    ]
    # The first 100 rows are duplicated and count twice in the fit.
    rows = [
        *enumerate(clean_texts + consonant_texts + shuffled_texts),
        *enumerate(clean_texts[:100]),
    ]
    docs = make_df(spark, rows)
    model = fit_quality(docs, docs.filter("doc_id < 400"))
    scores = np.array(
        [score for _, score in rows_of(score_quality(docs, model), "doc_id", "score")]
    )
    assert scores[:-100].min() > 0.7 > scores[-100:].max()

    features = np.insert(
        text_features(pa.array(text for _, text in sorted(rows)), model.unlikely),
        0,
        1,
        axis=1,
    )
    trusted, weights = features[:500], np.zeros(features.shape[1])
    for _ in range(10_000):
        trusted_logits = trusted @ weights
        all_logits = features @ weights
        loss_gradients = [
            (1 / (1 + np.exp(-x @ weights))) @ x / len(x) for x in (trusted, features)
        ]
        gradient = model.prior * (
            loss_gradients[0] - trusted.mean(axis=0)
        ) + 3e-4 * np.append(0, weights[1:])
        if (
            np.logaddexp(0, all_logits).mean()
            > model.prior * np.logaddexp(0, trusted_logits).mean()
        ):
            gradient += loss_gradients[1] - model.prior * loss_gradients[0]
        weights -= 2 * gradient
    assert scores == pytest.approx(1 / (1 + np.exp(-features @ weights)), abs=0.02)


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(positive_unlabelled, "_MAX_PASSES", 1)
    examples = make_df(
        spark,
        [([0.0], 5, 5), ([1.0], 0, 5)],
        "features array<double>, positives long, unlabelled long",
    )
    with pytest.raises(RuntimeError, match="not settled"):
        fit_classifier(examples, 1, 0.5)


def test_features_are_normalized_by_word_count_per_text():
    texts = pa.array(["GO GO GO GO!! 7 of the $ long\nwords come here last end", "end"])
    first, second = text_features(texts, np.zeros((3, 1 << 16), bool))
    scaled_features = dict(zip(FEATURES, first * 16))
    assert scaled_features == {
        "upper_case_words": 4,
        "numbers": 1,
        "short_words": 8,
        "overlong_words": 0,
        "stuttered_words": 3,
        "repeated_phrases": 1,
        "symbols": 1,
        "punctuation": 2,
        "doubled_signs": 1,
        "line_breaks": 1,
        "brevity": 4,
    }
    assert second[FEATURES.index("stuttered_words")] == 0
