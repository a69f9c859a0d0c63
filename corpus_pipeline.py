"""Corpus pipeline: quality and toxicity filtering, near-duplicate removal, decontamination and tokenization.

Each stage takes a session, the previous stage's output, and the directory containing the `labels` and
`benchmark` tables. All stages but the last preserve their input columns, regardless of name. Only
`doc_id` and `text` are used, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barcube.llm import bpe, queries
from barcube.llm.decontamination import drop_contaminated
from barcube.llm.near_duplicates import drop_near_duplicates
from barcube.llm.quality import drop_low_quality
from barcube.llm.toxicity import drop_toxic
from barcube.sources.scratch import materialize_with_cleanup


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the trusted documents in `docs`.

    Null text is treated as empty, and rows are scored independently. Without trusted documents, all rows are kept.
    """
    model = queries.quality_model(
        docs, queries.read_corpus_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model, queries.QUALITY_THRESHOLD)


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a span tagger trained on the labelled documents in `docs`.

    Rows are scored independently, and those with null or empty text are kept. If either class has no
    labels, all rows are kept.
    """
    model = queries.toxicity_model(
        docs, queries.read_corpus_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near duplicates at 80% five-word shingle similarity and keep the lowest ID in each cluster.

    Null and empty texts never match. Rows sharing an ID are deduplicated; rows with a null ID are all kept.
    """
    return drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept, and IDs are ignored."""
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed `token_ids`, its token count, and whether the round trip is lossless.

    Null and empty texts have no tokens. Every input row, including duplicates, produces one output row.
    """
    encoded = bpe.round_trip(docs, bpe.Tokenizer.from_file(queries.TOKENIZER_FILE))
    return encoded.selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "token_ids",
        "decoded = coalesce(text, '') AS lossless",
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
