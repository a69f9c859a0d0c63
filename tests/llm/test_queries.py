import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barcube.llm import queries, queries_sql
from barcube.sources.scratch import materialize
from tests.comparing import assert_same_table, in_order, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_prose,
    run_sql,
    with_conflicting_columns,
    words,
    write_tables,
)

SQL_BY_QUERY = {
    queries.near_duplicate_documents: queries_sql.DOCUMENT_CLUSTERS,
    queries.near_duplicate_embeddings: queries_sql.VECTOR_CLUSTERS,
    queries.archived_pages: queries_sql.RESPONSES_AND_REVISITS,
    queries.license_findings: queries_sql.BASE_PHRASE_POSITIONS,
    queries.conversation_digests: queries_sql.CONVERSATION_DIGESTS,
    queries.compressed_embeddings: queries_sql.VECTOR_CODES,
    queries.source_mixture: queries_sql.SOURCE_TARGETS,
    queries.periodic_runs: queries_sql.PERIODIC_RUNS,
}
# Maps each classifier query to (label table, label column, (fold count, held-out fold), prediction column).
CLASSIFIER_QUERIES = {
    queries.toxicity_scores: ("labels", "toxic", (5, 0), "predicted"),
    queries.quality_scores: ("labels", "quality", (4, 2), "predicted"),
    queries.document_languages: ("documents", "lang", (4, 2), "lang_pred"),
}


@pytest.mark.parametrize("job", SQL_BY_QUERY)
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, data_root, forbid_broadcasts, job
):
    forbid_broadcasts()
    data_dir = str(data_root / "sf0.001")
    expected = run_sql(SQL_BY_QUERY[job], data_dir)
    assert len(expected) > 0
    assert_same_table(
        job(spark, data_dir).select(expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize(
    "job",
    [
        *SQL_BY_QUERY,
        *CLASSIFIER_QUERIES,
        queries.benchmark_contamination,
        queries.token_digests,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("job", CLASSIFIER_QUERIES)
def test_predictions_stay_accurate_when_held_out_labels_are_corrupted(
    spark, data_root, tmp_path, job
):
    label_table, label_col, (num_folds, held_out_fold), prediction_col = (
        CLASSIFIER_QUERIES[job]
    )
    tables = {
        name: pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        for name in ("documents", "labels")
    }
    rows = tables[label_table].to_pylist()
    true_labels = {
        row["doc_id"]: row[label_col]
        for row in rows
        if zlib.crc32(b"%d" % row["doc_id"]) % num_folds == held_out_fold
    }
    for row in rows:
        if row["doc_id"] in true_labels:
            row[label_col] = "spoiled" if label_col == "lang" else 1 - row[label_col]
    tables[label_table] = pa.Table.from_pylist(rows, tables[label_table].schema)
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")

    predictions = dict(
        rows_of(job(spark, str(tmp_path)).filter("held_out"), "doc_id", prediction_col)
    )
    for label in set(true_labels.values()):
        correct = [
            predictions[doc] == label
            for doc in true_labels
            if true_labels[doc] == label
        ]
        assert sum(correct) >= 0.8 * len(correct)


def test_each_pipeline_stage_removes_only_its_target_documents(
    spark, tmp_path, forbid_broadcasts
):
    forbid_broadcasts()
    # Low-quality texts are deliberately corrupted, and nonsense words stand in for toxic terms.
    clean_texts = {doc: generate_prose(120, doc) for doc in range(300)}
    question = " ".join(words(20, "question"))
    rejected_by_stage = {
        "quality": {doc: "!! ".join(words(60, doc)).upper() for doc in range(300, 350)},
        "toxicity": {
            doc: f"{generate_prose(60, doc)} grobnak {generate_prose(60, -doc)} snurfle"
            for doc in range(400, 450)
        },
        "near_duplicates": {500: clean_texts[0], 501: clean_texts[1] + " More."},
        "decontamination": {600: f"{generate_prose(100, 600)} {question}"},
    }
    texts = clean_texts | {
        doc: text for group in rejected_by_stage.values() for doc, text in group.items()
    }
    data_dir = write_tables(
        tmp_path,
        documents=texts.items(),
        labels=[
            (
                doc,
                int(doc not in rejected_by_stage["quality"]),
                int(doc in rejected_by_stage["toxicity"]),
            )
            for doc in texts
            if doc % 3
        ],
        benchmark=[(1, question)],
    )
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered = materialize(stage(spark, docs, data_dir))
        assert filtered.columns == docs.columns
        assert rows_of(docs.exceptAll(filtered), "doc_id") == [
            (doc,) for doc in rejected_by_stage[name]
        ]
        docs = filtered
    tokens = corpus_pipeline.tokenize(spark, docs, data_dir)
    assert rows_of(tokens, "doc_id", "lossless", "n_tokens >= 120") == [
        (doc, True, True) for doc in clean_texts
    ]


def test_pipeline_keeps_edge_case_documents_without_labels(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=[*enumerate(EDGE_CASE_TEXTS)] * 2, labels=[(0, None, None)]
    )
    actual = rows_of(corpus_pipeline.run(spark, data_dir), "doc_id", "lossless")
    assert actual == [(doc, True) for doc in range(len(EDGE_CASE_TEXTS))]


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_pipeline_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, stage
):
    data_dir = write_tables(
        tmp_path, benchmark=[(1, " ".join(words(20, "question"))), (None, None)]
    )
    rows = [
        (1, generate_prose(100_000, "long")),
        (2, None),
        (3, ""),
        *[(4, generate_prose(30, 4)), (None, generate_prose(30, 5))] * 2,
    ]
    conflicting_cols = (
        "doc",
        "id",
        "score",
        "text_hash",
        "owner",
        "evidence",
        "token_ids",
        "decoded",
        "n_tokens",
    )
    docs = with_conflicting_columns(make_df(spark, rows), *conflicting_cols)
    result = stage(spark, docs, data_dir)
    expected_copies = 1 if name == "near_duplicates" else 2
    assert rows_of(result, "doc_id") == [
        (None,),
        (None,),
        (1,),
        (2,),
        (3,),
        *[(4,)] * expected_copies,
    ]
    assert name == "tokenization" or result.schema == docs.schema


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.keep_good_quality, corpus_pipeline.keep_non_toxic]
)
def test_classifier_stages_handle_edge_cases_in_training_data(spark, tmp_path, stage):
    # Low-quality texts are deliberately corrupted, and a nonsense word stands in for a toxic term.
    rejected_rows = [
        (doc, "!! ".join([*words(60, doc), "grobnak"]).upper()) for doc in range(40)
    ]
    clean_rows = [
        *((doc, generate_prose(120, doc)) for doc in range(40, 240)),
        (240, generate_prose(100_000, "long")),
        (None, generate_prose(120, 0)),
    ]
    edge_case_rows = [*enumerate(EDGE_CASE_TEXTS, 300)]
    labels = [
        *((doc, int(doc >= 40), int(doc < 40)) for doc in [*range(320), 0, 50]),
        (None, 1, 1),
        (60, None, None),
    ]
    rows = [
        *rejected_rows,
        *clean_rows,
        *edge_case_rows,
        rejected_rows[0],
        clean_rows[0],
        (None, rejected_rows[1][1]),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows), "id", "label", "score", "features", "positive"
    )
    filtered = stage(spark, docs, write_tables(tmp_path, labels=labels))
    assert filtered.schema == docs.schema
    assert [
        row for row in rows_of(filtered, "doc_id", "text") if row not in edge_case_rows
    ] == in_order([*clean_rows, clean_rows[0]])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
