import math
import random
import re

import pytest

from barcube.functions.columns import summarize
from barcube.llm import queries
from barcube.llm.mixing import mix_sources, plan_mix, round_robin_weights, word_count
from barcube.operators.series import ROWS_PER_TASK_SETTING
from tests.comparing import rows_of, count_shuffled_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    get_executed_plan,
    with_conflicting_columns,
    write_tables,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def compute_targets_by_redistribution(sizes, weights, budget, max_repeats):
    targets = dict.fromkeys(sizes, 0.0)
    excess = budget
    uncapped_sources = set(sizes)
    while excess > 1e-9 and uncapped_sources:
        budget_per_weight = excess / sum(weights[source] for source in uncapped_sources)
        excess = 0
        for source in list(uncapped_sources):
            targets[source] += budget_per_weight * weights[source]
            if (overflow := targets[source] - max_repeats * sizes[source]) >= 0:
                targets[source], excess = max_repeats * sizes[source], excess + overflow
                uncapped_sources.remove(source)
    return targets


@pytest.mark.parametrize(
    ("share", "max_repeats"), [(1, 3), (0.2, 1), (2, 2.5), (5, 3), (0, 3)]
)
def test_targets_match_iterative_redistribution(spark, share, max_repeats):
    rng = random.Random(share)
    sizes = {f"s{source}": int(1.4**source) - 1 for source in range(30)}
    weights = {source: rng.choice([0.5, 1.0, 2.0, 5.0]) for source in sizes}
    docs = make_df(spark, sizes.items(), "source string, tokens long")
    plan = plan_mix(
        docs,
        make_df(spark, weights.items(), WEIGHT_SCHEMA),
        share=share,
        max_repeats=max_repeats,
        size="tokens",
    )
    expected = compute_targets_by_redistribution(
        sizes, weights, share * sum(sizes.values()), max_repeats
    )
    assert dict(rows_of(plan, "source", "target")) == pytest.approx(expected)
    assert dict(rows_of(plan, "source", "rate * source_size")) == pytest.approx(
        expected
    )


def test_stochastic_rounding_of_copy_counts_is_unbiased_and_reproducible(
    spark, forbid_broadcasts
):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "array('hot', 'hot', 'hot', 'hot', 'warm', NULL)[int(id % 6)] AS source",
        "id % 11 AS tokens",
    )
    plan = plan_mix(
        docs,
        make_df(spark, [("hot", 1.0), ("warm", 2.0), (None, 9.0)], WEIGHT_SCHEMA),
        share=0.9,
        size="tokens",
    )
    assert dict(rows_of(plan, "source", "rate")) == pytest.approx(
        {"hot": 0.2, "warm": 1.6, None: 3}, rel=1e-3
    )

    mixed = mix_sources(docs, plan)
    copies = summarize(
        mixed, ["source", "doc_id"], copies="sort_array(collect_list(copy))"
    ).drop("doc_id")
    assert rows_of(copies.distinct()) == [
        (None, [0, 1, 2]),
        ("hot", [0]),
        ("warm", [0]),
        ("warm", [0, 1]),
    ]
    sampled_tokens = dict(rows_of(summarize(mixed, ["source"], taken="sum(tokens)")))
    assert sampled_tokens == pytest.approx(
        dict(rows_of(plan, "source", "target")), rel=0.03
    )

    first_run = rows_of(mixed)
    forbid_broadcasts()
    assert (
        rows_of(mix_sources(docs.repartition(5), plan))
        == first_run
        != rows_of(mix_sources(docs, plan, seed=1))
    )


def test_round_robin_weights_follow_code_point_order_across_tasks(spark, set_conf):
    set_conf(ROWS_PER_TASK_SETTING, 20)
    names = [*sorted(["", "B", "a", "é", "￿", "🙂", *map(str, range(100))]), None]
    docs = make_df(spark, [(name,) for name in names[::-1] * 2], "source string")
    actual = dict(rows_of(round_robin_weights(docs, (5, 2, 1))))
    assert actual == {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}


def test_handles_edge_case_texts_ids_and_weights(spark):
    texts = [*EDGE_CASE_TEXTS, "a\x0bb\x0cc\x1cd\xa0e", "word " * 500_000]
    word_counts = make_df(spark, enumerate(texts)).select("doc_id", word_count("text"))
    assert rows_of(word_counts) == [
        (doc, len((text or "").encode().split())) for doc, text in enumerate(texts)
    ]

    rows = [
        *[(1, "a b", "kept"), (None, None, "kept")] * 2,
        (2, " ", "blank"),
        *((3, "a", name) for name in "wxyz"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA), "rate", "size", "weight", "copy"
    )
    weights = [
        ("kept", 1.0),
        ("kept", 0.5),
        ("blank", 9.0),
        ("absent", 9.0),
        ("x", None),
        ("y", -1.0),
        ("z", math.nan),
    ]
    mixed = mix_sources(docs, plan_mix(docs, make_df(spark, weights, WEIGHT_SCHEMA)))
    assert mixed.columns == docs.columns
    expected = [(doc, copy, "extra") for doc in (None, 1) for copy in (0, 0, 1, 1)]
    assert rows_of(mixed, "doc_id", "copy", "rate") == expected


def test_source_mixture_includes_unsampled_documents_and_uses_no_python_udfs(
    spark, tmp_path
):
    documents = [(1, "a", None, "small"), (2, None, None, "wordless")]
    documents += [(doc, "a b c", None, None) for doc in range(3, 9)]
    result = queries.source_mixture(spark, write_tables(tmp_path, documents=documents))
    actual = rows_of(result, "doc_id", "size", "source_size", "target", "taken")
    assert actual[:2] == [(1, 1, 1, 3.0, 3), (2, 0, 0, 0.0, 0)]
    assert {row[1:] for row in actual[2:]} <= {
        (3, 18, 16.0, 0),
        (3, 18, 16.0, 3),
    } and len(actual) == 8
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(result))


@pytest.mark.parametrize(
    "columns", [["source", "rate", "documents"], ["source", "rate"]]
)
def test_hot_sources_are_not_shuffled_when_mix_plan_exceeds_broadcast_limit(
    spark, monkeypatch, set_conf, columns
):
    sources = ["hot"] * 1000 + [None] * 1000 + [f"site{i % 200}" for i in range(1000)]
    docs = make_df(
        spark,
        [(doc, "two words", source) for doc, source in enumerate(sources)],
        DOCUMENT_SCHEMA,
    )
    docs = with_conflicting_columns(docs, "rate", "documents")
    plan = plan_mix(docs, round_robin_weights(docs, [5, 2, 1])).select(columns)
    expected = rows_of(mix_sources(docs, plan))

    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("barcube.operators.joins.MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr("barcube.llm.mixing._BROADCAST_SOURCES", 4)
    assert rows_of(mix_sources(docs, plan)) == expected
    assert count_shuffled_rows(mix_sources(docs, plan), "text") == 990


def test_repeat_limit_applies_per_row_with_duplicate_and_null_ids(spark, tmp_path):
    documents = [
        *[(1, "a b", None, "rare"), (None, "a", None, "rare")] * 2,
        (2, "word " * 100, None, "usual"),
    ]
    result = queries.source_mixture(spark, write_tables(tmp_path, documents=documents))
    actual = rows_of(result, "doc_id", "size", "target", "taken")
    assert actual[:-1] == [(None, 1, 18.0, 3)] * 2 + [(1, 2, 18.0, 6)] * 2
