"""Integer product quantization, compressing vectors to one byte per subvector.

Components are quantized to integers, and each vector is split into equal-length subvectors. Each subspace has
a codebook of centroids, fitted over all rows with Lloyd's algorithm. A subvector's code is the index of its
nearest centroid, as found by `slice_search`. All arithmetic is exact, so results are deterministic across
partitionings and task retries.

Each iteration is a single pass that shuffles no vectors: tasks emit only their partial sums per centroid.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcube.functions.columns import summarize
from barcube.llm.arrays import list_array, struct_array
from barcube.llm.slice_search import SliceIndex

_MAX_ENTRIES = 256
_CODEBOOK_SCHEMA = "digest string, dimensions int, scale long, shape array<int>, components array<long>"


@dataclass(frozen=True)
class Codebooks:
    entries: np.ndarray
    """Integer centroids with shape (subspaces, centroids, subvector dimensions)."""
    dimensions: int
    scale: int
    """Scale factor: a component x is quantized to floor(scale * x)."""

    def digest(self) -> str:
        """Return the SHA-256 of the comma-separated decimal centroid components, which ties codes to codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to one row to store with the codes, so later sessions can decode them and encode new vectors."""
        row = (
            self.digest(),
            self.dimensions,
            self.scale,
            list(self.entries.shape),
            self.entries.ravel().tolist(),
        )
        return spark.createDataFrame([row], _CODEBOOK_SCHEMA).coalesce(1)

    @classmethod
    def from_table(cls, df: DataFrame, digest: str | None = None) -> Codebooks:
        """Load codebooks serialized by `to_table`. `digest` is required if the table contains multiple fits."""
        matching_df = df if digest is None else df.filter(F.col("digest") == digest)
        rows = (
            matching_df.select("digest", "dimensions", "scale", "shape", "components")
            .distinct()
            .take(2)
        )
        if len(rows) != 1:
            raise LookupError(
                "the table holds several codebooks"
                if rows
                else "the table holds no such codebooks"
            )
        [row] = rows
        codebooks = cls(
            np.array(row.components, np.int64).reshape(row.shape),
            row.dimensions,
            row.scale,
        )
        if codebooks.digest() != row.digest:
            raise ValueError("the stored entries don't match their digest")
        return codebooks

    def quantize(self, vectors: pa.Array) -> np.ndarray:
        """Quantize to integers with shape (subspaces, vectors, subvector dimensions), zero-padding the tail."""
        parts, _, sub_dim = self.entries.shape
        components = (
            vectors.flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(vectors), self.dimensions)
        )
        max_abs = math.isqrt((1 << 63) // (4 * parts * sub_dim)) // self.scale - 1
        if np.abs(components).max(initial=0) > max_abs:
            raise ValueError(
                f"at a scale of {self.scale}, components beyond {max_abs} would overflow the error"
            )
        quantized = np.zeros((len(vectors), parts * sub_dim), np.int64)
        quantized[:, : self.dimensions] = np.floor(components * self.scale)
        return quantized.reshape(len(vectors), parts, sub_dim).swapaxes(0, 1)

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid indices and their squared distances, each with shape (subspaces, vectors)."""
        codes, errors = zip(
            *(
                SliceIndex(centroids).nearest(points)
                for centroids, points in zip(self.entries, parts)
            )
        )
        return np.array(codes), np.array(errors)


def fit_codebooks(
    df: DataFrame,
    *,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Codebooks:
    """Fit `parts` codebooks of `entries` centroids each, using up to `rounds` iterations of Lloyd's algorithm.

    Centroids are seeded from the vectors with the lowest ids (nulls last, ties broken by vector). Each iteration
    updates a centroid to the floored mean of its assigned subvectors, or leaves it unchanged if it has none.
    All valid vectors are used, including duplicates, and `df` is scanned as in `refine_codebooks`. With fewer
    vectors than `entries`, each vector seeds one centroid, so empty input gives empty codebooks.

    A vector is invalid if it is null or empty, has a null or non-finite component, or does not have the
    most common length. Components whose squares could overflow a long raise an error.
    """
    if min(parts, entries, scale) < 1 or entries > _MAX_ENTRIES or rounds < 0:
        raise ValueError(
            f"parts and scale must be positive, and a codebook has 1 to {_MAX_ENTRIES} entries"
        )
    vectors_df = df.select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector")
    ).filter(_is_finite("vector"))
    lengths_df = summarize(
        vectors_df.filter("size(vector) > 0"),
        ["size(vector) AS dimensions"],
        vectors="count(*)",
    )
    dimensions = (
        summarize(
            lengths_df, [], usual="max_by(dimensions, struct(vectors, dimensions))"
        )
        .first()
        .usual
        or 0
    )
    codebooks = Codebooks(
        np.zeros((parts, 0, max(1, -(-dimensions // parts))), np.int64),
        dimensions,
        scale,
    )
    if not dimensions:
        return codebooks

    vectors_df = vectors_df.filter(f"size(vector) = {dimensions}")
    seeds = (
        vectors_df.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    )
    codebooks = replace(
        codebooks, entries=codebooks.quantize(pa.array([seed.vector for seed in seeds]))
    )
    return refine_codebooks(df, codebooks, rounds, vector_col=vector_col)


def refine_codebooks(
    df: DataFrame, codebooks: Codebooks, rounds: int, *, vector_col: str = "embedding"
) -> Codebooks:
    """Run up to `rounds` more iterations to resume a stored fit or adapt it to new vectors. Invalidates old codes.

    For the same input, the result does not depend on how iterations are split across calls. Each iteration scans
    `df` once, and fitting stops early on convergence, when no centroid changes. Vectors are validated as in
    `encode_vectors`. If none are valid, the codebooks are unchanged.
    """
    vectors_df = _filter_valid_vectors(df, codebooks, vector_col).select(
        F.col(vector_col).alias("vector")
    )
    for _ in range(rounds if codebooks.dimensions else 0):
        previous = codebooks
        codebooks = _update_codebooks(codebooks, vectors_df)
        if np.array_equal(previous.entries, codebooks.entries):
            break
    return codebooks


def encode_vectors(
    df: DataFrame, codebooks: Codebooks, *, vector_col: str = "embedding"
) -> DataFrame:
    """Return the rows with valid vectors, adding or replacing the `code` and `error` columns.

    `code` has one byte per subvector, and `error` is the squared distance to the assigned centroids, with distance
    in units of 1 / scale. Rows are encoded independently. Empty input returns an empty DataFrame.
    """

    def encode(vectors: pa.Array) -> pa.Array:
        codes, errors = codebooks.assign(codebooks.quantize(vectors))
        packed = pa.py_buffer(codes.T.astype(np.uint8).tobytes())
        code_array = pa.Array.from_buffers(
            pa.binary(len(codes)), len(vectors), [None, packed]
        )
        return struct_array(code=code_array.cast(pa.binary()), error=errors.sum(axis=0))

    valid_df = _filter_valid_vectors(df, codebooks, vector_col)
    encoded = F.arrow_udf(encode, "struct<code: binary, error: long>")(vector_col)
    return valid_df.withColumns({"code": encoded["code"], "error": encoded["error"]})


def decode_vectors(
    df: DataFrame, codebooks: Codebooks, *, code_col: str = "code"
) -> DataFrame:
    """Add or replace `decoded`, the vector reconstructed from each code. Null codes decode to null."""
    parts = len(codebooks.entries)

    def decode(codes: pa.Array) -> pa.Array:
        filled = codes.fill_null(bytes(parts)).cast(pa.binary(parts)).to_pylist()
        centroids = codebooks.entries[
            np.arange(parts),
            np.frombuffer(b"".join(filled), np.uint8).reshape(-1, parts),
        ]
        # Quantization rounds down, so dequantize each integer to the midpoint of its interval.
        vectors = (
            centroids.reshape(len(codes), -1)[:, : codebooks.dimensions] + 0.5
        ) / codebooks.scale
        return list_array(
            np.arange(len(codes) + 1) * codebooks.dimensions,
            vectors.astype(np.float32).ravel(),
        )

    return df.withColumn(
        "decoded",
        F.when(F.isnotnull(code_col), F.arrow_udf(decode, "array<float>")(code_col)),
    )


def _filter_valid_vectors(
    df: DataFrame, codebooks: Codebooks, vector_col: str
) -> DataFrame:
    return df.filter(
        _is_finite(vector_col)
        & (F.array_size(vector_col) == (codebooks.dimensions or None))
    )


def _is_finite(vector_col: str) -> Column:
    """Check that all components are finite. NaN fails because Spark orders it above infinity; nulls propagate."""
    return F.forall(vector_col, lambda component: F.abs(component) < math.inf)


def _update_codebooks(codebooks: Codebooks, vectors_df: DataFrame) -> Codebooks:
    """Run one iteration of Lloyd's algorithm. Only codebook-sized aggregates are collected to the driver."""
    parts, num_centroids, sub_dim = codebooks.entries.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, num_centroids, 1 + sub_dim), np.int64)
        for batch in batches:
            points = codebooks.quantize(batch["vector"])
            assignments = (np.arange(parts)[:, None], codebooks.assign(points)[0])
            np.add.at(totals, assignments, np.insert(points, 0, 1, axis=2))
        nonzero_idx = np.flatnonzero(totals)
        yield pa.record_batch(
            {"slot": nonzero_idx, "total": totals.ravel()[nonzero_idx]}
        )

    partial_sums_df = vectors_df.mapInArrow(
        compute_partial_sums, "slot long, total long"
    )
    aggregated = summarize(partial_sums_df, ["slot"], total="sum(total)").toArrow()
    totals = np.zeros((parts, num_centroids, 1 + sub_dim), np.int64)
    totals.put(aggregated["slot"].to_numpy(), aggregated["total"].to_numpy())
    counts, sums = totals[:, :, :1], totals[:, :, 1:]
    return replace(
        codebooks,
        entries=np.where(counts > 0, sums // counts.clip(1), codebooks.entries),
    )
