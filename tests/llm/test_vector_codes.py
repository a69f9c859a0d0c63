import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from barcube.llm.slice_search import SliceIndex
from barcube.llm.vector_codes import (
    Codebooks,
    decode_vectors,
    encode_vectors,
    fit_codebooks,
    refine_codebooks,
)
from tests.comparing import rows_of
from tests.llm.corpus import make_df, get_executed_plan, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def squared_distances(points, entries):
    return ((points[:, None] - entries) ** 2).sum(axis=2)


def codebook_by_brute_force(points, entries, num_iterations):
    codebook = points[:entries].copy()
    for _ in range(num_iterations):
        nearest = squared_distances(points, codebook).argmin(axis=1)
        for entry in set(nearest):
            codebook[entry] = (
                points[nearest == entry].sum(axis=0) // (nearest == entry).sum()
            )
    return codebook


@pytest.mark.parametrize("entries", [1, 16, 64, 65, 256])
@pytest.mark.parametrize(
    "spread", [2, 1000, 400_000_000], ids=["ties", "ordinary", "beyond doubles"]
)
def test_nearest_entry_matches_brute_force_and_breaks_ties_by_lowest_index(
    entries, spread
):
    rng = np.random.default_rng(entries)
    codebook = rng.integers(-spread, spread, (entries, 5))
    points = rng.integers(-spread, spread + 3, (3000, 5))
    nearest, errors = SliceIndex(codebook).nearest(points)
    distances = squared_distances(points, codebook)
    assert (nearest == distances.argmin(axis=1)).all() and (
        errors == distances.min(axis=1)
    ).all()


def test_candidate_masks_match_hypercube_membership_and_prune_most_entries():
    rng = np.random.default_rng(0)
    codebook = rng.integers(0, 100, (200, 3))
    points = rng.integers(0, 100, (500, 3))
    index = SliceIndex(codebook)
    radii = index.initial_radii(points)
    candidate_mask = np.unpackbits(
        index.candidates(points, radii).view(np.uint8), axis=1, bitorder="little"
    )
    in_hypercube = np.abs(points[:, None] - codebook).max(axis=2) <= radii[:, None]
    assert (candidate_mask[:, :200] == in_hypercube).all() and not candidate_mask[
        :, 200:
    ].any()
    assert in_hypercube.any(axis=1).all() and in_hypercube.mean() < 1 / 3


@pytest.mark.parametrize("partitions", [1, 7])
def test_codebooks_and_codes_match_brute_force_regardless_of_partitioning(
    spark, partitions
):
    vectors = np.random.default_rng(1).normal(-0.1, 0.3, (600, 12))
    # A third of the rows are identical. Two initial centroids are equal, so the second cluster starts empty.
    vectors[1], vectors[400:] = vectors[0], vectors[2]
    df = make_df(
        spark, list(enumerate(vectors.tolist()))[::-1], VECTOR_SCHEMA
    ).repartition(partitions)
    codebooks = fit_codebooks(df, parts=3, entries=5, rounds=4, scale=64)

    subvectors = (
        np.floor(vectors * 64).astype(np.int64).reshape(600, 3, 4).swapaxes(0, 1)
    )
    expected = [codebook_by_brute_force(points, 5, 4) for points in subvectors]
    assert (codebooks.entries == expected).all()
    distances = np.array(list(map(squared_distances, subvectors, expected)))
    codes = distances.argmin(axis=2).T.tolist()
    errors = distances.min(axis=2).sum(axis=0)
    actual = rows_of(encode_vectors(df, codebooks), "vec_id", "code", "error")
    assert actual == list(zip(range(600), map(bytes, codes), errors))


def test_round_trip_has_only_rounding_error_with_one_entry_per_vector(spark):
    vectors = np.random.default_rng(2).normal(0, 1, (70, 10))
    df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    codebooks = fit_codebooks(df, parts=4, entries=100, rounds=1)
    reconstructed = decode_vectors(encode_vectors(df, codebooks), codebooks)
    _, errors, decoded = zip(*rows_of(reconstructed, "vec_id", "error", "decoded"))
    assert codebooks.entries.shape == (4, 70, 3) and not any(errors)
    assert np.abs(decoded - vectors).max() < 0.51 / 4096
    assert "Exchange" not in get_executed_plan(reconstructed)
    assert rows_of(
        decode_vectors(make_df(spark, [(None,)], "code binary"), codebooks)
    ) == [(None, None)]


def test_drops_invalid_vectors_and_keeps_null_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [0.0, 0.0]),
        *[(8, [-0.3, 1.0])] * 2,
        (9, [2.0, 2.0]),
    ]
    vectors = with_conflicting_columns(
        make_df(spark, rows, VECTOR_SCHEMA), "id", "vector", "code", "error", "slot"
    )
    codebooks = fit_codebooks(vectors, parts=2, entries=1, rounds=1, scale=2)
    assert codebooks.entries.tolist() == [[[0]], [[2]]]
    encoded = encode_vectors(vectors, codebooks)
    assert encoded.columns == vectors.columns
    assert rows_of(encoded, "vec_id", "error", "id") == [
        (None, 4, "extra"),
        *[(8, 1, "extra")] * 2,
        (9, 20, "extra"),
    ]

    invalid_df = vectors.filter("vec_id < 5")
    assert encode_vectors(invalid_df, fit_codebooks(invalid_df)).collect() == []


def test_rejects_components_that_would_overflow_squared_error(spark):
    df = make_df(spark, [(1, [1.0]), (2, [1e30])], VECTOR_SCHEMA)
    with pytest.raises(PythonException, match="would overflow"):
        fit_codebooks(df, parts=1, entries=1)


def test_codebooks_round_trip_through_parquet(spark, tmp_path):
    vectors = make_df(
        spark,
        enumerate(np.random.default_rng(0).standard_normal((60, 7)).tolist()),
        VECTOR_SCHEMA,
    )
    fitted = fit_codebooks(vectors, parts=2, entries=5, rounds=1)
    empty = fit_codebooks(vectors.limit(0))
    for codebooks in (fitted, fitted, empty):
        codebooks.to_table(spark).write.mode("append").parquet(str(tmp_path))
    stored = spark.read.parquet(str(tmp_path))

    def encode_and_decode(codebooks):
        return rows_of(decode_vectors(encode_vectors(vectors, codebooks), codebooks))

    assert encode_and_decode(
        Codebooks.from_table(stored, fitted.digest())
    ) == encode_and_decode(fitted)
    assert (
        encode_and_decode(Codebooks.from_table(stored.filter("dimensions = 0"))) == []
    )
    for digest in (None, "unknown"):
        with pytest.raises(LookupError):
            Codebooks.from_table(stored, digest)
    # Simulate data corruption by reversing the stored components.
    corrupted = stored.selectExpr(
        "* EXCEPT (components)", "reverse(components) AS components"
    )
    with pytest.raises(ValueError, match="digest"):
        Codebooks.from_table(corrupted, fitted.digest())


def test_refine_codebooks_matches_brute_force_and_stops_at_convergence(spark):
    points = np.array([[0], [1], [2], [4], [9], [30], [31]])
    df = make_df(
        spark,
        [*enumerate(points.astype(float).tolist()), (7, None), (8, [1.0, 2.0])],
        VECTOR_SCHEMA,
    )
    initial_codebooks = fit_codebooks(df, parts=1, entries=2, rounds=1, scale=1)
    assert (
        refine_codebooks(df, initial_codebooks, 1).entries
        == codebook_by_brute_force(points, 2, 2)
    ).all()
    assert (
        refine_codebooks(df, initial_codebooks, 10**9).entries
        == codebook_by_brute_force(points, 2, 50)
    ).all()
    assert (
        refine_codebooks(df.filter("vec_id >= 7"), initial_codebooks, 3).digest()
        == initial_codebooks.digest()
    )
