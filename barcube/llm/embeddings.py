"""Near-duplicate vectors, by an exact range join in cells around pivots.

On the unit sphere a cosine of at least t is a distance of at most r = sqrt(2 - 2t). Each vector lives
in the cell of its nearest pivot. If two vectors within r live in different cells, the line between
them crosses the plane halfway between the two pivots, so by the triangle inequality their distances
to that plane add up to at most r. One of them is thus within r / 2 of it. A vector therefore *visits*
every cell whose plane is that near, and each cell joins its residents to its residents and visitors.

The same holds for any set of vectors, so a crowded cell is split again around pivots of its own, and
cells stay small however large the table is. A cluster that no pivots can take apart is tiled instead.

In hundreds of dimensions every vector is near every such plane, and only many pivots together say much. So
within a tile, the distances to a few dozen pivots place each vector in a space of that many dimensions,
where no distance is greater than the true one (Connor et al., "High-Dimensional Simplexes for Supermetric
Search", 2017). Only the pairs that are within r there are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcube.functions.columns import derive, summarize
from barcube.llm.arrays import list_array, offsets, chunk_slices
from barcube.llm.components import connected_components, union_find
from barcube.llm.tiles import map_tiles, ordered_pairs, split_tile
from barcube.operators.joins import with_join_hint, lookup
from barcube.sources.scratch import materialize

# NaN is greater than infinity, and `array_contains` is null if the vector holds a null.
_IS_VALID_ROW = """label IS NOT NULL AND array_max(vector) < float('inf') AND NOT array_contains(vector, float('-inf'))
             AND (array_max(vector) > 0 OR array_min(vector) < 0)"""
# Far more than rounding can move a dot product of unit vectors.
_ROUNDING_TOLERANCE = 1e-9
_MATRIX_ENTRIES = 1 << 20
# A cell is crowded if it has this many times the residents that it should have.
_CROWDING = 4
_MAX_DEPTH = 8
# Up to this many, pivots grow with the root of the vectors. Each one more adds to the visits.
_FEW_PIVOTS = 16
# How many members of a cell show whether its pivots are worth using.
_TRIAL_ROWS = 512


def near_duplicate_vectors(
    rows: DataFrame,
    min_cosine: float = 0.98,
    *,
    cell_rows: int = 1024,
    max_pivots: int = 1024,
    block_rows: int = 2048,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Per row its id, `n_links`, `component_id` and `kept`.

    Vectors of equal label and length are linked if their cosine, in double precision, is at least
    `min_cosine`. Without `label_col`, all are compared. `n_links` counts direct links, `component_id`
    is the least id that links reach, and that vector is `kept`.

    A label's vectors are split into cells of at most about `cell_rows`, around up to `max_pivots` at a time.
    Cells that are larger all the same are tiled in blocks of `block_rows`. These three numbers change
    the cost and never the result.

    A vector links with nothing if it or its label is null, it is empty or zero, or a component is
    null or not finite. Repeated rows count as copies of each other. Rows without an id are left out,
    other columns are ignored whatever their names, and no rows give no rows.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    vectors = rows.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).alias("vector"),
        (F.col(label_col) if label_col else F.lit(0)).alias("label"),
    ).filter("id IS NOT NULL")
    originals = summarize(
        vectors.filter(_IS_VALID_ROW),
        ["label", "vector"],
        node="min(id)",
        copies="count(*)",
    )
    originals = materialize(derive(originals, dimensions="size(vector)"))

    levels = _cell_members(
        originals, math.sqrt(2 - 2 * min_cosine), cell_rows, max_pivots
    )
    members = reduce(DataFrame.unionByName, levels)
    join = partial(_join_tile, min_cosine)
    schema = "node long, links long, other long"
    found = materialize(
        map_tiles(members, ["depth", "cell"], "node", block_rows, join, schema)
    )
    roots = connected_components(found.filter("other < node").select("node", "other"))
    degrees = summarize(found, ["node"], links="sum(links)")

    repeated = with_join_hint(
        originals.filter("copies > 1").select("label", "vector", "node")
    )
    nodes = vectors.join(repeated, ["label", "vector"], "left").selectExpr(
        "id", "coalesce(node, id) AS node"
    )
    classes = summarize(originals, ["node"], copies="sum(copies - 1)").join(
        degrees, "node", "left"
    )
    result = derive(
        lookup(nodes, classes.join(roots, "node", "left"), ["node"]),
        n_links="coalesce(copies, 0) + coalesce(links, 0)",
        component_id="coalesce(other, node)",
    )
    return result.select(
        F.col("id").alias(id_col),
        "n_links",
        "component_id",
        F.expr("id = component_id AS kept"),
    )


def _cell_members(
    originals: DataFrame, radius: float, cell_rows: int, max_pivots: int
) -> Iterator[DataFrame]:
    """Depth by depth, the residents and visitors of the cells that aren't split further, for `map_tiles`.

    For each split on its way, a member notes in `came_from` its home if it went as a visitor, or else -1.
    Where it went as a resident, it notes the `higher_cells` that it visits too.
    """
    nothing = "CAST(array() AS array<int>)"
    members = derive(
        originals, passive="false", came_from=nothing, higher_cells=nothing
    )
    key = ["label", "dimensions"]
    for depth in range(_MAX_DEPTH + 1):
        # Every label is split that has two vectors for pivots and two to try them on.
        is_crowded = f"active_rows > {_CROWDING * cell_rows if depth else 3}"
        cells = summarize(
            members,
            key,
            active_rows="count_if(NOT passive)",
            passive_rows="count_if(passive)",
        )
        cells = cells.filter("active_rows > 0").sortWithinPartitions(*key)
        cells = with_join_hint(
            derive(cells, depth=str(depth), cell="monotonically_increasing_id()")
        )
        members = members.join(cells, key).drop(*key)
        if depth == _MAX_DEPTH or cells.filter(is_crowded).isEmpty():
            break
        pivots = materialize(
            _sample_pivots(members.filter(is_crowded), radius, cell_rows, max_pivots)
        )
        split = with_join_hint(pivots.select("cell", "shares").distinct())
        if split.isEmpty():
            break
        yield members.join(split, "cell", "anti")
        placed = _place(members.join(split, "cell"), pivots, radius, depth * max_pivots)
        members = _assign_child_cells(materialize(placed))
        key = ["parent", "pivot"]
    yield members


def _sample_pivots(
    members: DataFrame, radius: float, cell_rows: int, max_pivots: int
) -> DataFrame:
    """Pivots from a sample of each cell, unless the rest of the sample shows that they save too little.

    A label's own pivots must save a quarter of its meetings, and further ones half of a cell's. `shares` says
    in how many parts the cell's members are to be placed.
    """

    def choose(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("lot")
        vectors = _normalize_rows(_to_matrix(sample["vector"].combine_chunks()))
        count = min(sample["wanted"][0].as_py(), (len(sample) + 1) // 2)
        home, near = _nearby_cells(vectors[count:], vectors[:count], radius)
        meetings = near.sum(axis=0)[home].sum() - len(home)
        unsplit = len(home) * (len(home) - 1) * sample["active_share"][0].as_py()
        worth_it = meetings < (0.5 if sample["depth"][0].as_py() else 0.75) * unsplit
        return sample.select(["cell", "shares", "lot", "vector"]).slice(
            0, count if worth_it else 0
        )

    size = "(active_rows + passive_rows)"
    sample = members.selectExpr(
        *("cell", "depth"),
        f"ceil({size} / {_CROWDING * max(cell_rows, max_pivots)}) AS shares",
        "xxhash64(depth, vector) AS lot",
        "vector",
        f"least(ceil(greatest({size} / {cell_rows}, least(sqrt({size}), {_FEW_PIVOTS}))), {max_pivots}) AS wanted",
        f"active_rows / {size} AS active_share",
    ).filter(f"pmod(lot, {size}) < wanted + {_TRIAL_ROWS}")
    return sample.groupBy("cell").applyInArrow(
        choose, sample.drop("depth", "wanted", "active_share").schema
    )


def _place(
    members: DataFrame, pivots: DataFrame, radius: float, first_number: int
) -> DataFrame:
    """Each member with its `home` among its cell's pivots and all those that it is `near`, home included.

    Every share of a cell gets the pivots. Their numbers count from `first_number`.
    """

    def place(share: pa.Table, centres: pa.Table) -> pa.Table:
        centres = _normalize_rows(
            _to_matrix(centres.sort_by("lot")["vector"].combine_chunks())
        )
        vectors = (
            _normalize_rows(_to_matrix(share["vector"].combine_chunks()))
            if len(share)
            else centres[:0]
        )
        home, near = _nearby_cells(vectors, centres, radius)
        numbers = np.arange(first_number, first_number + len(centres), dtype=np.int32)
        cells = list_array(offsets(near.sum(axis=1)), numbers[near.nonzero()[1]])
        return share.append_column("home", pa.array(numbers[home])).append_column(
            "near", cells
        )

    shares = members.selectExpr(
        "cell",
        "pmod(xxhash64(vector), shares) AS share",
        "node",
        "copies",
        "vector",
        "came_from",
        "higher_cells",
    )
    centres = pivots.selectExpr(
        "cell AS parent", "explode(sequence(0, shares - 1)) AS share", "lot", "vector"
    )
    together = shares.groupBy("cell", "share").cogroup(
        centres.groupBy("parent", "share")
    )
    return together.applyInArrow(
        place, f"{shares.schema.toNullable().toDDL()}, home int, near array<int>"
    )


def _assign_child_cells(placed: DataFrame) -> DataFrame:
    return derive(placed, pivot="explode(near)").selectExpr(
        *("cell AS parent", "pivot", "node", "copies", "vector"),
        "pivot != home AS passive",
        "array_append(came_from, IF(pivot = home, -1, home)) AS came_from",
        "concat(higher_cells, filter(near, other -> pivot = home AND other > home)) AS higher_cells",
    )


def _nearby_cells(
    vectors: np.ndarray, centres: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Each unit vector's nearest centre, and for every centre whether it lives in or visits its cell."""
    cosines = vectors @ centres.T
    home = cosines.argmax(axis=1)
    # The distance to the plane between two pivots is the lead in cosine over their gap.
    leads = (
        np.sqrt(2 - 2 * centres @ centres.T + _ROUNDING_TOLERANCE)
        * math.sqrt(radius**2 + _ROUNDING_TOLERANCE)
        / 2
    )
    return home, cosines.max(axis=1, keepdims=True) - cosines <= leads[home]


def _join_tile(
    min_cosine: float, tile: pa.RecordBatch, left: slice, right: slice
) -> pa.RecordBatch:
    """For each vector with links in the tile, their number and the least vector that they reach."""
    vectors = _to_matrix(tile["vector"])
    unit = _normalize_rows(vectors)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    links = np.zeros(len(tile))
    roots = np.arange(len(tile))
    images = project_onto_pivots(unit, min_cosine)
    for rows, columns in split_tile(left, right):
        first, second = ordered_pairs(
            images[rows] @ images[columns].T >= min_cosine - _ROUNDING_TOLERANCE,
            rows,
            columns,
        )
        if not len(first):
            continue
        cosines = _dot_products(unit, first, second)
        linked = (cosines >= min_cosine - _ROUNDING_TOLERANCE) & ~_counted_elsewhere(
            tile, first, second
        )
        close = np.flatnonzero(linked & (cosines < min_cosine + _ROUNDING_TOLERANCE))
        for part in chunk_slices(
            np.full(len(close), vectors.shape[1]), _MATRIX_ENTRIES
        ):
            linked[close[part]] &= (
                _cosines(vectors[first[close[part]]], vectors[second[close[part]]])
                >= min_cosine
            )
        first, second = first[linked], second[linked]
        links += np.bincount(first, copies[second], len(tile)) + np.bincount(
            second, copies[first], len(tile)
        )
        roots = union_find(roots, first, second)

    least = nodes.copy()
    np.minimum.at(least, roots, nodes)
    found = pa.record_batch(
        {"node": nodes, "links": links.astype(np.int64), "other": least[roots]}
    )
    return found.filter(links > 0)


def project_onto_pivots(unit: np.ndarray, min_cosine: float) -> np.ndarray:
    """Shorter unit vectors whose cosines are at least those of the given ones, the first of which are pivots.

    An image is a vector's position in the span of the pivots, and its height above that. There are enough pivots
    to keep three times the squared radius between two unrelated vectors.
    """
    count = 8 + math.ceil(3 * (1 - min_cosine) * unit.shape[1])
    if count >= min(unit.shape):
        return unit
    positions = unit @ np.linalg.qr(unit[:count].T).Q
    return np.column_stack(
        [positions, np.sqrt(1 + _ROUNDING_TOLERANCE - (positions**2).sum(axis=1))]
    )


def _dot_products(
    unit: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Those of the pairs of rows, from one matrix product over the rows that are in any."""
    rows, columns = (
        np.bincount(ends, minlength=len(unit)) > 0 for ends in (first, second)
    )
    return (unit[rows] @ unit[columns].T)[
        rows.cumsum()[first] - 1, columns.cumsum()[second] - 1
    ]


def _cosines(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Matrix products round differently from tile to tile, so close calls are all made by this formula."""
    a, b = _rescale_rows(first), _rescale_rows(second)
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def _counted_elsewhere(
    tile: pa.RecordBatch, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """At each split a pair counts in the home of one of the two: the higher, if they visit each other's."""
    higher_cells = tile["higher_cells"]
    elsewhere = np.zeros(len(first), bool)
    owners = np.repeat(np.arange(len(tile)), higher_cells.value_lengths().to_numpy())
    visits = higher_cells.flatten().to_numpy().astype(np.int64) * len(tile) + owners
    for homes in _to_matrix(tile["came_from"]).astype(np.int64).T:
        elsewhere |= (homes[first] >= 0) & (homes[second] >= 0)
        for resident, visitor in ((first, second), (second, first)):
            elsewhere |= np.isin(homes[visitor] * len(tile) + resident, visits)
    return elsewhere


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows in double precision, times a power of two that keeps their squares in range."""
    matrix = matrix.astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows of length one. A pivot that was cut down to zeros points along the diagonal."""
    matrix = _rescale_rows(np.where(matrix.any(axis=1, keepdims=True), matrix, 1))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
