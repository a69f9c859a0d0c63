import math

import numpy as np
import pytest

from barcube.llm import queries
from barcube.llm.embeddings import near_duplicate_vectors, project_onto_pivots
from barcube.llm.tiles import map_tiles
from tests.comparing import rows_of
from tests.llm.corpus import (
    make_df,
    find_connected_components,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.fixture
def tiled(monkeypatch):
    """Capture the cell membership DataFrame that each join passes to `map_tiles`."""
    captured = []

    def spy_map_tiles(members_df, *args):
        captured.append(members_df)
        return map_tiles(members_df, *args)

    monkeypatch.setattr("barcube.llm.embeddings.map_tiles", spy_map_tiles)
    return captured


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "max_pivots"),
    [(3, 0.98, 1024), (8, 0.75, 1024), (4, 0.99, 8)],
)
def test_near_duplicates_match_brute_force_across_skewed_cells(
    spark, dimensions, min_cosine, max_pivots
):
    rng = np.random.default_rng(dimensions)
    scattered = rng.standard_normal((500, dimensions))
    clustered = scattered[0] + 0.05 * rng.standard_normal((250, dimensions))
    vectors = np.vstack(
        [
            scattered,
            clustered,
            scattered[:20],
            3 * scattered[:20],
            np.tile(scattered[1], (30, 1)),
        ]
    )
    labels = rng.choice(3, len(vectors), p=[0.8, 0.19, 0.01])

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= min_cosine)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    components = find_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum(), components[i], components[i] == i)
        for i in range(len(normalized))
    ]

    vectors_df = make_df(
        spark,
        zip(range(len(normalized)), vectors.tolist(), labels.tolist()),
        VECTOR_SCHEMA,
    )
    result_df = near_duplicate_vectors(
        vectors_df, min_cosine, cell_rows=15, max_pivots=max_pivots, block_rows=24
    )
    assert rows_of(result_df) == expected


def test_splits_oversized_cells_recursively_and_counts_each_link_once(
    spark, tiled, forbid_broadcasts
):
    forbid_broadcasts()
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [rng.standard_normal((2000, 3)), 1 + 0.001 * rng.standard_normal((200, 3))]
    )
    labels = np.arange(len(vectors)) // 2000
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    link_counts = (
        (normalized @ normalized.T >= 0.995) & (labels[:, None] == labels)
    ).sum(axis=1) - 1

    vectors_df = make_df(
        spark,
        zip(range(len(normalized)), vectors.tolist(), labels.tolist()),
        VECTOR_SCHEMA,
    )
    result_df = near_duplicate_vectors(vectors_df, 0.995, cell_rows=20, max_pivots=8)
    assert rows_of(result_df, "vec_id", "n_links") == list(enumerate(link_counts))
    [(max_depth, max_active_rows)] = rows_of(
        tiled[0].filter("node < 2000"), "max(depth)", "max(active_rows)"
    )
    assert max_depth >= 3 and max_active_rows < 2000 / 8
    assert rows_of(tiled[0].filter("node >= 2000"), "max(depth)", "count(*)") == [
        (0, 200)
    ]


def test_partitions_small_label_groups_in_sample_data_into_cells(
    spark, data_root, tiled
):
    queries.near_duplicate_embeddings(spark, str(data_root / "sf0.01"))
    [(min_depth, cell_count)] = rows_of(tiled[0], "min(depth)", "count(DISTINCT cell)")
    assert min_depth == 1 and cell_count >= 60


def test_pivots_prune_most_pairs_in_768_dimensions_without_false_negatives(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((900, 768))
    vectors[600:] = vectors[:300] + 0.203 * rng.standard_normal((300, 768))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    projected = project_onto_pivots(normalized, 0.98)
    assert (
        projected.shape[1] < 768 / 12
        and (projected @ projected.T >= normalized @ normalized.T).all()
    )
    assert np.triu(projected @ projected.T >= 0.98, 1).sum() < 320

    link_counts = (normalized @ normalized.T >= 0.98).sum(axis=1) - 1
    result_df = near_duplicate_vectors(
        make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA), label_col=None
    )
    assert (
        rows_of(result_df, "vec_id", "n_links") == list(enumerate(link_counts))
        and 200 < link_counts.sum() < 400
    )


def test_invalid_vectors_have_no_links_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *((100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)),
        *[
            (120, [1.0, 0.0], None),
            (121, [1.0, 0.0], None),
            (122, [1.0, 0.0, 0.0], 1),
            (None, [1.0, 0.0], 1),
        ],
        *[(1, [1.0, 0.0], 1), (2, [4e300, 3e300], 1), (3, [4e-300, -3.000001e-300], 1)],
        *[(4, [-1.0, 0.0], 1)] * 2,
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, rows, VECTOR_SCHEMA), "id", "vector", "node", "n_links"
    )
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(100, 112), 120, 121, 122]
    ]
    expected_valid = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (4, 1, 4, True),
    ]
    assert (
        rows_of(near_duplicate_vectors(vectors_df, 0.8, cell_rows=1))
        == expected_valid + expected_singletons
    )
