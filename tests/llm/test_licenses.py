import random
import re

import pytest

from barcube.llm.license_templates import NOTICES, Template
from barcube.llm.licenses import scan_licenses, word_frequencies
from tests.comparing import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)

LICENSE_PHRASES = {
    b"cc by": "cc-by",
    b"general public license": "gpl",
    b"all rights reserved": "reserved",
}


def base_features_by_brute_force(text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    matches = {
        i: label
        for i in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if words[i : i + len(phrase.split())] == phrase.split()
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_base_phrases_match_brute_force_without_python_udfs(spark):
    rng = random.Random(0)
    fragments = [
        "CC",
        "cc",
        "by",
        "BY",
        "All rights",
        "reserved",
        "general_public",
        "License",
        "lİcense",
        "byé",
        "x",
    ]
    texts = [
        *(
            "".join(
                fragment + rng.choice(" -\n\xa0")
                for fragment in rng.choices(fragments, k=25)
            )
            for _ in range(300)
        ),
        *EDGE_CASE_TEXTS,
        f"{generate_prose(100_000, 'long')} all rights reserved",
        "cc by " * 5000,
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, [*enumerate(texts), (0, texts[0])]),
        "words",
        "gate",
        "label",
        "doc",
    )
    result_df = scan_licenses(docs_df)
    columns = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert rows_of(result_df, *columns) == [
        (doc_id, *base_features_by_brute_force(text))
        for doc_id, text in enumerate(texts)
    ]
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(result_df))


def test_notice_matching_tolerates_edits_but_requires_aligned_key_phrases(spark):
    bsd = next(notice.text for notice in NOTICES if notice.label == "bsd")
    cases = {
        None: (
            "Released under the MIT License. CC BY-SA elsewhere.",
            "cc-by,cc-by-sa,mit",
            3,
        ),
        1: (bsd.replace("following conditions", "next three terms"), "bsd", 1),
        2: (bsd.replace("are permitted", "are forbidden"), "", 0),
        3: (" ".join(reversed(bsd.split())), "", 0),
        4: (f"source and binary forms {generate_prose(50, 0)} are permitted", "", 0),
        5: ("GNU General Public License, version 2", "gpl,gpl-2.0", 2),
    }
    rows = [
        *((doc_id, text) for doc_id, (text, _, _) in cases.items()),
        *enumerate((n.text for n in NOTICES), 100),
    ]
    results_by_id = {
        row.doc_id: row for row in scan_licenses(make_df(spark, rows)).collect()
    }
    for doc_id, (_, labels, match_count) in cases.items():
        assert (results_by_id[doc_id].labels, len(results_by_id[doc_id].matches)) == (
            labels,
            match_count,
        )
    assert 0.5 < results_by_id[1].score < 1 and results_by_id[2].score == 0
    for doc_id, notice in enumerate(NOTICES, 100):
        assert (0, notice.label, 1.0) in results_by_id[doc_id].matches


def test_custom_templates_replace_defaults(spark):
    docs_df = make_df(spark, [(1, "For the café's use only. All rights reserved.")])
    result_df = scan_licenses(
        docs_df, [Template("house", "CAFé's use only"), Template("nothing", "...")]
    )
    assert rows_of(result_df, "labels", "first_word") == [("house", 2)]


def test_stored_batch_frequencies_reproduce_full_corpus_scores(
    spark, tmp_path, monkeypatch
):
    bsd = next(notice.text for notice in NOTICES if notice.label == "bsd")
    texts = [
        bsd.replace("following", "next"),
        None,
        *["following conditions"] * 20,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, enumerate(texts)), "word", "files"
    )
    batch1_df = docs_df.where("doc_id < 2")
    batch2_df = docs_df.where("doc_id >= 2")
    path = str(tmp_path / "frequencies")
    for batch_df in (batch1_df, batch2_df, docs_df.limit(0)):
        word_frequencies(batch_df).write.mode("append").parquet(path)
    frequencies_df = spark.read.parquet(path)
    counts = dict(frequencies_df.groupBy("word").sum("files").collect())
    assert (counts[""], counts["following"], counts["conditions"], counts["gnu"]) == (
        len(texts),
        20,
        21,
        0,
    )

    expected = rows_of(
        scan_licenses(docs_df).where("doc_id < 2"), "doc_id", "labels", "score"
    )
    assert rows_of(scan_licenses(batch1_df), "doc_id", "labels", "score") != expected
    monkeypatch.delattr("barcube.llm.licenses.word_frequencies")
    assert (
        rows_of(
            scan_licenses(batch1_df, frequencies=frequencies_df),
            "doc_id",
            "labels",
            "score",
        )
        == expected
    )
    with pytest.raises(ValueError, match="other templates"):
        scan_licenses(
            batch1_df,
            [Template("house", "staff eyes only")],
            frequencies=frequencies_df,
        )
