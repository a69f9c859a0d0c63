"""Held-out folds and size-bounded training samples."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcube.functions.columns import summarize
from barcube.sources.scratch import materialize, materialize_with_metrics

T = TypeVar("T")


def in_fold(id_col: str, num_folds: int, fold_index: int) -> Column:
    """Return whether the CRC-32 of the ID string, modulo `num_folds`, is `fold_index`. False for a null ID."""
    return (F.crc32(F.col(id_col).cast("string")) % num_folds).eqNullSafe(fold_index)


def labelled_sample(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to `max_rows` and `max_bytes` of whole texts per class, adding `positive` and `class_size`.

    Joins (`id`, `text`) with (`id`, `label`). Labels other than 0 and 1 are ignored, and an ID with
    both counts as 1. Rows are selected by ID hash, so the sample is independent of partitioning.
    Texts are deduplicated within each class. No text outside the sample is shuffled.
    """
    labels = labels.filter("label IN (0, 1)").join(
        texts.select("id"), "id", "left_semi"
    )
    labels, class_counts = materialize_with_metrics(
        summarize(labels, ["id"], positive="max(label) = 1"),
        negatives="count_if(NOT positive)",
        positives="count_if(positive)",
    )
    negatives, positives = (
        labels.filter(F.col("positive") == is_positive)
        .orderBy(F.xxhash64("id"))
        .limit(max_rows)
        for is_positive in (False, True)
    )
    sample = texts.join(F.broadcast(negatives.union(positives)), "id").filter(
        "text IS NOT NULL"
    )
    class_size_expr = f"IF(positive, {class_counts['positives']}L, {class_counts['negatives']}L) AS class_size"
    return limit_bytes_per_stratum(
        sample.selectExpr("positive", "text", class_size_expr), "positive", max_bytes
    )


def limit_bytes_per_stratum(
    df: DataFrame, stratum_col: str, max_bytes: int
) -> DataFrame:
    """Deduplicate rows and keep at most `max_bytes` of `text` per stratum.

    Rows are selected in hash order, with the hash added as `lot`. The input row count must be bounded.
    """
    df = materialize(
        df.withColumn("lot", F.xxhash64(*df.columns)).dropDuplicates(["lot"])
    )
    bytes_used, selected_hashes = {}, []
    for row_hash, stratum, size in sorted(
        df.selectExpr("lot", stratum_col, "octet_length(text)").collect()
    ):
        if bytes_used.get(stratum, 0) + size <= max_bytes:
            bytes_used[stratum] = bytes_used.get(stratum, 0) + size
            selected_hashes.append(f"{row_hash}L")
    return df.filter(
        f"lot IN ({', '.join(selected_hashes)})" if selected_hashes else "false"
    )


def fit_on_executor(sample: DataFrame, fit: Callable[[pa.RecordBatch], T]) -> T | None:
    """Run `fit` on an executor over a sample from `limit_bytes_per_stratum`. Return None if the sample is empty.

    Only the result is collected to the driver. It must consist of plain values and arrays.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            yield pa.record_batch(
                {
                    "result": [
                        pickle.dumps(fit(pa.concat_batches(all_batches).sort_by("lot")))
                    ]
                }
            )

    rows = sample.coalesce(1).mapInArrow(fit_partition, "result binary").collect()
    return pickle.loads(rows[0].result) if rows else None
