"""Extract the dominant common factor from all tickers' minute returns.

Block Krylov iteration finds the leading right singular vector of the minute-by-ticker matrix.
The matrix and all vectors stay in DataFrames, and matrix products run as a join and an aggregation.
Only the vectors' Gram matrix, whose size is bounded, is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barcube.functions.columns import summarize
from barcube.operators.joins import with_join_hint
from barcube.operators.market import minute_returns
from barcube.sources.scratch import materialize, materialize_with_metrics

_BLOCK_SIZE = 6
_MAX_BASIS_SIZE = 36
_MAX_PASSES = 200
# Directions with a squared norm below this fraction of the largest are treated as rounding error.
_RANK_TOLERANCE = 1e-13


def compute_factor_loadings(bars: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """Compute each ticker's loading in the leading right singular vector, signed so the sum is >= 0.

    The loadings are accurate to `tolerance` if the second singular value is at most
    99 percent of the first. Raises `ArithmeticError` if the iteration does not converge.
    """
    returns_df, return_metrics = materialize_with_metrics(
        minute_returns(bars), largest="max(abs(minute_return))"
    )
    tickers_df = summarize(returns_df, ["ticker"], minute_count="count(*)")
    if not return_metrics["largest"]:
        # All returns are zero, so any unit vector is a valid solution.
        return tickers_df.selectExpr("*", f"pow({tickers_df.count()}, -0.5) AS loading")

    # Random initialization is not biased towards any factor, which avoids converging to a non-dominant one.
    init_sql = ", ".join(
        f"xxhash64(ticker, {i}) / {2.0**63}D" for i in range(_BLOCK_SIZE)
    )
    empty_sql = "CAST(array() AS array<double>)"
    vectors_df = tickers_df.selectExpr(
        "*",
        f"{empty_sql} AS basis",
        f"{empty_sql} AS images",
        f"array({init_sql}) AS block",
    )
    width = _BLOCK_SIZE
    for _ in range(_MAX_PASSES):
        vectors_df = materialize(
            _extend_basis(returns_df, with_join_hint(vectors_df), width)
        )
        ritz_vectors, residuals, error_bound = _compute_ritz_vectors(
            _compute_gram_matrix(vectors_df)
        )
        vectors_df = _restart_basis(vectors_df, ritz_vectors, residuals)
        width = residuals.shape[1]
        if error_bound <= tolerance:
            loadings_df = vectors_df.selectExpr(
                "ticker", "minute_count", "basis[0] AS loading"
            )
            loadings_df, loading_metrics = materialize_with_metrics(
                loadings_df, sign="IF(sum(loading) < 0, -1, 1)"
            )
            return loadings_df.selectExpr(
                "ticker",
                "minute_count",
                f"{loading_metrics['sign']} * loading AS loading",
            )
    raise ArithmeticError(f"no factor stands out after {_MAX_PASSES} passes")


def _extend_basis(returns_df: DataFrame, vectors: DataFrame, width: int) -> DataFrame:
    """Append `block` to `basis` and its product with A^T A to `images`, where A is the returns matrix."""
    product_sql = (
        f"array({', '.join(f'sum(minute_return * block[{i}])' for i in range(width))})"
    )
    minute_df = summarize(
        returns_df.join(vectors, "ticker"), ["minute_no"], block=product_sql
    )
    ticker_df = summarize(
        returns_df.join(with_join_hint(minute_df), "minute_no"),
        ["ticker"],
        image=product_sql,
    )
    return ticker_df.join(vectors, "ticker").selectExpr(
        "ticker",
        "minute_count",
        "concat(basis, block) AS basis",
        "concat(images, image) AS images",
    )


def _compute_ritz_vectors(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Run a Rayleigh-Ritz step on the Gram matrix of the basis and its images.

    Returns the Ritz vectors as linear combinations of the basis, the orthonormalized residuals
    as linear combinations of the basis and images, and an error bound for the leading Ritz vector.
    """
    size = len(gram) // 2
    transform = _compute_orthonormal_transform(
        gram[:size, :size], gram.diagonal()[:size].max()
    )
    eigvals, eigvecs = np.linalg.eigh(transform.T @ gram[:size, size:] @ transform)
    eigvals = eigvals[::-1][:_MAX_BASIS_SIZE]
    ritz_vectors = (transform @ eigvecs)[:, ::-1][:, :_MAX_BASIS_SIZE]
    residuals = (
        np.vstack([-ritz_vectors * eigvals, ritz_vectors])[:, :_BLOCK_SIZE] / eigvals[0]
    )
    residual_gram = residuals.T @ gram @ residuals
    error_bound = np.sqrt(max(residual_gram[0, 0], 0)) / (1 - 0.99**2)
    return (
        ritz_vectors,
        residuals @ _compute_orthonormal_transform(residual_gram, 1),
        error_bound,
    )


def _compute_orthonormal_transform(gram: np.ndarray, scale: float) -> np.ndarray:
    eigvals, eigvecs = np.linalg.eigh(gram)
    is_independent = eigvals > _RANK_TOLERANCE * scale
    return eigvecs[:, is_independent] / np.sqrt(eigvals[is_independent])


def _compute_gram_matrix(vectors: DataFrame) -> np.ndarray:
    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch["both"].flatten().to_numpy().reshape(len(batch), -1)
            entries = (matrix.T @ matrix).ravel()
            yield pa.record_batch(
                {"entry": np.arange(len(entries)), "product": entries}
            )

    partials_df = vectors.selectExpr("concat(basis, images) AS both").mapInArrow(
        compute_partials, "entry long, product double"
    )
    entries = (
        summarize(partials_df, ["entry"], product="sum(product)")
        .toArrow()
        .sort_by("entry")["product"]
        .to_numpy()
    )
    return entries.reshape(round(len(entries) ** 0.5), -1)


def _restart_basis(
    vectors: DataFrame, best: np.ndarray, residuals: np.ndarray
) -> DataFrame:
    """Restart with the Ritz vectors `best` as the basis, their images, and `residuals` as the next block."""

    def change_basis(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            basis, images = (
                batch[name].flatten().to_numpy().reshape(len(batch), -1)
                for name in ("basis", "images")
            )
            matrices = {
                "basis": basis @ best,
                "images": images @ best,
                "block": np.hstack([basis, images]) @ residuals,
            }
            columns = {
                name: pa.array(list(matrix), pa.list_(pa.float64()))
                for name, matrix in matrices.items()
            }
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"],
                    "minute_count": batch["minute_count"],
                    **columns,
                }
            )

    array_fields_ddl = "basis array<double>, images array<double>, block array<double>"
    return vectors.mapInArrow(
        change_basis, f"ticker string, minute_count long, {array_fields_ddl}"
    )
