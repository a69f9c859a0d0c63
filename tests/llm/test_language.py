"""Tests for language identification. Each language is synthetic, generated from its own syllable set."""

import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from barcube.llm import language
from barcube.llm.language import fit_languages, identify_languages, viterbi_spans
from tests.comparing import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_prose,
    with_conflicting_columns,
)

SYLLABLES_BY_LANGUAGE = {
    "north": "sk ja tr ol ne ri ång".split(),
    "south": "ci ne ri za ol lla ño".split(),
    "east": "ка ро ми ну ле".split(),
    "far": "कि रा मु ने".split(),
}
EXAMPLE_SCHEMA = "text string, lang string"


def generate_text_in_language(lang, word_count, seed=0):
    return generate_prose(word_count, seed, SYLLABLES_BY_LANGUAGE[lang])


@pytest.fixture
def model(spark):
    examples = [
        (generate_text_in_language(lang, 50, seed), lang)
        for lang in SYLLABLES_BY_LANGUAGE
        for seed in range(20)
    ]
    edge_cases = [
        (None, "empty"),
        ("123", "digits"),
        ("unlabelled", None),
        (generate_text_in_language("north", 5000), "north"),
    ]
    return fit_languages(
        with_conflicting_columns(
            make_df(spark, examples + edge_cases, EXAMPLE_SCHEMA), "language", "count"
        )
    )


@pytest.mark.parametrize("penalty", [0, 3, 8, 100])
def test_viterbi_finds_optimal_path_across_blocks(monkeypatch, penalty):
    monkeypatch.setattr(language, "_VITERBI_BLOCK", 3)
    paths = np.array(list(product(range(3), repeat=8)))
    for seed in range(30):
        scores = np.random.default_rng(seed).integers(-9, 0, (3, 8))
        predicted_path = [
            state
            for start, end, state in viterbi_spans(scores, penalty)
            for _ in range(start, end)
        ]
        candidates = np.vstack([predicted_path, paths])
        path_scores = scores[candidates, np.arange(8)].sum(axis=1) - penalty * (
            np.diff(candidates) != 0
        ).sum(axis=1)
        assert path_scores[0] == path_scores.max()


def test_labels_unseen_and_edge_case_texts_as_known_language_or_undetermined(
    spark, model
):
    assert model.languages[0] == "north" and sorted(model.languages) == sorted(
        SYLLABLES_BY_LANGUAGE
    )
    unseen = [
        (generate_text_in_language(lang, 12, seed), lang)
        for lang in SYLLABLES_BY_LANGUAGE
        for seed in range(100, 130)
    ]
    long_text = (
        generate_text_in_language("north", 20_000)
        + " "
        + generate_text_in_language("south", 80_000)
    )
    without_letters = [(text, "und") for text in (None, "", " ", "12 ?! 🙂", "́")]
    rows = [
        *unseen * 2,
        (long_text, "south"),
        ("αβγ", "north"),
        *without_letters,
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    for row in identify_languages(
        with_conflicting_columns(make_df(spark, rows, EXAMPLE_SCHEMA), "score"), model
    ).collect():
        assert row.lang in (None, row.lang_pred) and 0 <= row.score <= 1
        assert row.lang is None or (row.score == 0) == (
            row.lang == "und" or row.text == "αβγ"
        )


def test_spans_split_on_passage_and_script_changes_but_not_isolated_words(spark, model):
    north, south = (
        generate_text_in_language(lang, 27).rstrip(".") for lang in ("north", "south")
    )
    segments = [
        (f"{north} ci {north} αβγ {north}", "north"),
        ("ка", "east"),
        (south, "south"),
        (north, "north"),
    ]
    text = "🙂 " + " – ".join(segment for segment, _ in segments)
    predictions_df = identify_languages(make_df(spark, [(1, text)]), model)
    [(predicted_lang, score, spans)] = rows_of(
        predictions_df, "lang_pred", "score", "spans"
    )
    assert [
        (text[span["start"] : span["end"]], span["lang"]) for span in spans
    ] == segments
    assert predicted_lang == "north" and score == pytest.approx(0.8, abs=0.05)


def test_classifies_300_languages(spark):
    bigrams = [
        "".join(pair) for pair in product("abcdefghijklmnopqrstuvwxyz", repeat=2)
    ]
    syllables_by_lang = {
        f"lang{n}": list(np.random.default_rng(n).choice(bigrams, 6))
        for n in range(300)
    }
    train_rows, test_rows = (
        [
            (generate_prose(60, seed, syllables), lang)
            for lang, syllables in syllables_by_lang.items()
        ]
        for seed in (0, 1)
    )
    predictions_df = identify_languages(
        make_df(spark, test_rows, EXAMPLE_SCHEMA),
        fit_languages(make_df(spark, train_rows, EXAMPLE_SCHEMA)),
    )
    assert rows_of(predictions_df, "count_if(lang = lang_pred)") == [(300,)]


def test_mixed_language_labels_match_brute_force_ngram_model(spark):
    def extract_ngrams(text):
        padded = [f" {word} " for word in re.findall(r"\w+", text.lower())]
        return [
            word[i : i + n]
            for word in padded
            for n in range(1, 5)
            for i in range(len(word) - n + 1)
        ]

    langs = ("north", "south")
    smoothing = 0.01 / 2**16
    examples = [(generate_text_in_language(lang, 3000), lang) for lang in langs]
    ngram_counts = [Counter(extract_ngrams(text)) for text, _ in examples]
    ngram_probs = [
        {ngram: count / counts.total() for ngram, count in counts.items()}
        for counts in ngram_counts
    ]
    texts = [
        " ".join(
            generate_text_in_language(langs[(n + i) % 2], 1 + n % (3 + i), n)
            for i in range(3)
        )
        for n in range(30)
    ]
    model = fit_languages(make_df(spark, examples, EXAMPLE_SCHEMA))
    for row in identify_languages(make_df(spark, enumerate(texts)), model).collect():
        words = list(re.finditer(r"\w+", row.text))
        scores = [
            [
                sum(math.log(probs.get(g, 0) + smoothing) for g in extract_ngrams(w[0]))
                / 4
                for w in words
            ]
            for probs in ngram_probs
        ]
        predicted_path = [
            next(langs.index(span.lang) for span in row.spans if word.end() <= span.end)
            for word in words
        ]
        paths = np.array([predicted_path, *product(range(2), repeat=len(words))])
        path_scores = np.array(scores)[paths, np.arange(len(words))].sum(
            axis=1
        ) - 20 * (np.diff(paths) != 0).sum(axis=1)
        assert path_scores[0] > path_scores.max() - 0.5
        letter_counts = np.bincount(predicted_path, [len(word[0]) for word in words], 2)
        assert letter_counts[langs.index(row.lang_pred)] == letter_counts.max()
