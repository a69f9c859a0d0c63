"""Predefined jobs over a directory of corpus tables. Each takes a SparkSession and the directory path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcube.functions.columns import derive, summarize
from barcube.llm import bpe, mixing, web_archives
from barcube.llm.chat import transcript_digests
from barcube.llm.decontamination import contamination_report
from barcube.llm.embeddings import near_duplicate_vectors
from barcube.llm.language import fit_languages, identify_languages
from barcube.llm.licenses import scan_licenses
from barcube.llm.near_duplicates import cluster_near_duplicates
from barcube.llm.periodic_runs import run_report
from barcube.llm.quality import QualityModel, fit_quality, score_quality
from barcube.llm.sampling import in_fold
from barcube.llm.toxicity import ToxicityModel, fit_on_documents, score_toxicity
from barcube.llm.vector_codes import encode_vectors, fit_codebooks
from barcube.operators.joins import lookup
from barcube.sources.dataset import table_path
from barcube.sources.scratch import materialize, new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7
# Held-out fold for each model, as (number of folds, fold index). Its labels are never used for training.
TOXICITY_FOLD = (5, 0)
QUALITY_FOLD = LANGUAGE_FOLD = (4, 2)
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model on the `toxic` labels outside the held-out fold."""
    return fit_on_documents(docs, labels.filter(~in_fold("doc_id", *TOXICITY_FOLD)))


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a quality model on the `quality` = 1 labels outside the held-out fold. Labels of 0 are ignored."""
    return fit_quality(
        docs, labels.filter("quality = 1").filter(~in_fold("doc_id", *QUALITY_FOLD))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, toxic spans and held-out flag."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    scored = score_toxicity(docs, toxicity_model(docs, labels))
    return scored.select(
        "doc_id",
        _held_out_column(TOXICITY_FOLD),
        "score",
        _prediction_column(TOXICITY_THRESHOLD),
        "spans",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and held-out flag."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    scored = score_quality(docs, quality_model(docs, labels))
    return scored.select(
        "doc_id",
        _held_out_column(QUALITY_FOLD),
        "score",
        _prediction_column(QUALITY_THRESHOLD),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, using a Jaccard similarity threshold of 0.85 on five-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), similarity=0.85
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for license phrases and notices."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Archive all pages to `out` (a scratch directory by default) and return the archived records' metadata.

    Sizes and digests are computed from the payloads read back from the archives. For a revisit record,
    `refers_to` is the page ID of the original response.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    packages = web_archives.write_packages(
        pages, out or new_scratch_path(spark, "archives")
    )
    records = web_archives.read_records(
        web_archives.index_packages(packages)
    ).selectExpr(
        "bigint(try_element_at(headers, 'warc-page-id')) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_id",
        "record_type",
        "refers_to",
    )
    resolved = web_archives.resolve_revisits(
        materialize(records), "page_id", "payload_bytes", "payload_digest"
    )
    return resolved.selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "IF(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each conversation's turns and loss-masked text, parsed back from its transcript."""
    return transcript_digests(read_corpus_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language, language spans and held-out flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_languages(docs.filter(~in_fold("doc_id", *LANGUAGE_FOLD)))
    return identify_languages(docs, model).select(
        "doc_id", _held_out_column(LANGUAGE_FOLD), "lang_pred", "score", "spans"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and cluster, linking same-label vectors with cosine similarity >= 0.98."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    tokenizer = bpe.Tokenizer.from_file(TOKENIZER_FILE, tokenizer_dir)
    return bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    ).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid vector's 8-part product quantization code in hex, its error and its label's total error."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(vectors, parts=8, entries=16, rounds=6, scale=4096)
    encoded = materialize(
        encode_vectors(vectors, codebooks).select("vec_id", "label", "code", "error")
    )
    encoded = derive(encoded, kind="struct(label)")
    return lookup(
        encoded,
        summarize(encoded, ["kind"], label_error="sum(error)"),
        ["kind"],
        "inner",
    ).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{codebooks.digest()}' AS codebooks_sha256",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a corpus-sized mixture, with its source's target.

    `SOURCE_WEIGHTS` are assigned round-robin, and no source is repeated more than three times. Each input row
    produces one output row that counts only its own copies, even if it is a duplicate or has a null ID.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    doc_sizes = materialize(derive(doc_sizes, row="monotonically_increasing_id()"))
    plan = mixing.plan_mix(
        doc_sizes,
        mixing.round_robin_weights(doc_sizes, SOURCE_WEIGHTS),
        share=1,
        max_repeats=3,
        size="size",
    )
    with_copies = doc_sizes.unionByName(
        mixing.mix_sources(doc_sizes, plan), allowMissingColumns=True
    )
    copy_counts = summarize(
        with_copies, ["row", "doc_id", "source", "size"], copies="count(copy)"
    )
    joined = lookup(
        *(derive(df, origin="struct(source)") for df in (copy_counts, plan)),
        ["origin"],
        "inner",
    )
    return joined.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic run count, longest run, and digests of the runs and collapsed text."""
    return run_report(read_corpus_table(spark, data_dir, "documents"))


def _held_out_column(fold: tuple[int, int]) -> Column:
    return in_fold("doc_id", *fold).alias("held_out")


def _prediction_column(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
