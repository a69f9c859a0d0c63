"""Tests for toxicity scoring. Made-up nonsense words stand in for toxic terms."""

import random
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest

from barcube.functions.columns import summarize
from barcube.llm.crf import FEATURE_BITS, Tagger, forward_backward, spelling_features
from barcube.llm.sampling import labelled_sample
from barcube.llm.text import Characters, Words
from barcube.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_on_documents,
    fit_on_spans,
    score_toxicity,
)
from tests.comparing import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
    words,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def insulting(seed):
    rng, tokens = random.Random(seed), words(60, seed)
    for _ in range(3):
        tokens.insert(
            rng.randrange(60),
            rng.choice(["Grobnak", "snurfle", f"zlorp{rng.randrange(10**6)}"]),
        )
    return " ".join(tokens)


@pytest.mark.parametrize("coupling", [-4.0, 0.0, 1.5, 9.0])
def test_forward_backward_matches_brute_force_enumeration(coupling):
    rng = np.random.default_rng(0)
    chains = [rng.normal(-coupling, 4, size) for size in (1, 9, 2, 1, 7)]
    marginals = []
    log_partition = 0
    expected_adjacent = 0
    for scores in chains:
        tags = np.array(list(product([0, 1], repeat=len(scores))))
        adjacent_counts = (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        weights = np.exp(tags @ scores + coupling * adjacent_counts)
        marginals += list(weights @ tags / weights.sum())
        log_partition += np.log(weights.sum())
        expected_adjacent += weights @ adjacent_counts / weights.sum()
    has_previous = np.concatenate([np.arange(len(scores)) > 0 for scores in chains])
    actual = forward_backward(np.concatenate(chains), has_previous, coupling)
    assert [*actual.inside, actual.log_partition, actual.adjacent] == pytest.approx(
        [*marginals, log_partition, expected_adjacent]
    )


def test_scores_and_spans_match_brute_force_enumeration(spark):
    weights = np.append(
        0, np.random.default_rng(0).normal(0, 1.5, (1 << FEATURE_BITS) - 1)
    )
    calibration = [-3, 2, 1, 0.5]
    texts = [" ".join(words(1 + seed % 10, seed)) for seed in range(60)]
    model = ToxicityModel(Tagger(weights, -2.0, 1.5), np.array(calibration))
    for row in score_toxicity(
        make_df(spark, enumerate(texts)).coalesce(1), model
    ).collect():
        tokens = Words(Characters(pa.array([row.text])))
        features = (
            np.vstack(
                [
                    spelling_features(tokens, np.arange(len(tokens))),
                    tokens.pair_hashes(),
                ]
            )
            >> 64 - FEATURE_BITS
        )
        tags = np.array(list(product([0, 1], repeat=len(tokens))))
        potentials = np.exp(
            tags @ (weights[features].sum(axis=0) - 2)
            + 1.5 * (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        )
        marginals = potentials @ tags / potentials.sum()

        thresholded = marginals * (marginals > 0.02)
        doc_features = [
            1,
            thresholded.max(),
            np.log1p(thresholded.sum()),
            np.log1p(thresholded.sum() / (1 + len(tokens) / 100)),
        ]
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-np.dot(doc_features, calibration))), abs=1e-4
        )
        spans = groupby(zip(row.text.split(), marginals), lambda pair: pair[1] >= 0.5)
        expected = [
            " ".join(word for word, _ in span) for is_toxic, span in spans if is_toxic
        ]
        assert [row.text[span.start : span.end] for span in row.spans] == expected


def test_fit_on_documents_predicts_spans_and_scores_for_unseen_texts(spark):
    texts = [
        insulting(doc) if doc % 4 == 0 else generate_prose(60, doc)
        for doc in range(800)
    ]
    # Near-duplicates of one toxic text must not cause its harmless words to be flagged as toxic.
    near_duplicates = [
        (1000 + n, f"harmless filler {insulting('copied')} {n}") for n in range(40)
    ]
    labels = [
        *((doc, int(doc % 4 == 0)) for doc in range(600)),
        *((doc, 1) for doc, _ in near_duplicates),
    ]
    edge_case_labels = [(None, 1), (601, None), (602, 7), (0, 1), (9999, 1)]
    model = fit_on_documents(
        make_df(spark, [*enumerate(texts), *near_duplicates]),
        make_df(spark, labels + edge_case_labels, LABEL_SCHEMA),
    )

    clean_texts = [
        *EDGE_CASE_TEXTS * 2,
        "harmless filler " * 3,
        generate_prose(200_000, "long"),
    ]
    unseen_rows = [
        *((doc % 4 == 0, texts[doc]) for doc in range(600, 800)),
        *((False, text) for text in clean_texts),
    ]
    text_with_toxic_suffix = f"é🙂 {generate_prose(200_000, 'long')} SNURFLE"
    docs = with_conflicting_columns(
        make_df(
            spark,
            [*unseen_rows, (None, text_with_toxic_suffix)],
            "toxic boolean, text string",
        ),
        "score",
    )
    scored = score_toxicity(docs, model)
    for row in scored.collect():
        assert 0 <= row.score <= 1 and row.toxic in (None, row.score >= 0.5)
        flagged = (
            " ".join(row.text[span.start : span.end] for span in row.spans)
            .lower()
            .split()
        )
        assert flagged == [
            word
            for word in (row.text or "").lower().split()
            if word[:4] in ("grob", "snur", "zlor")
        ]
    assert "Exchange" not in get_executed_plan(scored)
    filtered = drop_toxic(docs.filter("toxic IS NOT NULL"), model)
    assert rows_of(filtered, "toxic", "score") == [(False, "extra")] * (
        150 + len(clean_texts)
    )


def test_fit_on_spans_learns_context_dependent_toxicity(spark):
    examples = [
        (None, None),
        ("no spans", None),
        ("odd span", [{"start": None, "end": 3}]),
    ]
    for seed in range(150):
        context = " ".join(words(6, seed))
        span = {"start": len(context) + 5, "end": len(context) + 16}
        examples += [
            (f"{context} you blarg wibble {context}", [span]),
            (f"{context} the blarg {context}", []),
        ]
    model = fit_on_spans(
        make_df(
            spark, examples, "text string, spans array<struct<start: long, end: long>>"
        )
    )
    scored = score_toxicity(
        make_df(spark, enumerate(["ba you blarg wibble de", "ba the blarg de"])), model
    )
    actual = rows_of(scored, "doc_id", "score >= 0.5", "spans.start", "spans.end")
    assert actual == [(0, True, [7], [19]), (1, False, [], [])]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    texts = make_df(
        spark,
        ((doc, generate_prose(20, doc)) for doc in range(300)),
        "id long, text string",
    )
    labels = texts.selectExpr("id", "int(id < 10) AS label")
    samples = [
        labelled_sample(
            texts.repartition(partitions), labels, max_rows=50, max_bytes=3000
        )
        for partitions in (1, 5)
    ]
    assert rows_of(samples[0]) == rows_of(samples[1])
    clean_stats, toxic_stats = rows_of(
        summarize(
            samples[0],
            ["positive", "class_size"],
            rows="count(*)",
            size="sum(length(text))",
        )
    )
    assert (
        toxic_stats[:3] == (True, 10, 10)
        and clean_stats[:2] == (False, 290)
        and 2800 < clean_stats[3] <= 3000
    )


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_no_toxicity(spark, label):
    docs = make_df(spark, enumerate(map(insulting, range(20))))
    scored = score_toxicity(
        docs, fit_on_documents(docs, docs.selectExpr("doc_id", f"{label} AS toxic"))
    )
    assert rows_of(scored, "max(score) < 0.01", "sum(size(spans))") == [(True, 0)]
