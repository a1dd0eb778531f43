"""Exact cosine similarity self-join of vectors, using pigeonhole filtering on subspaces.

Unit vectors with cosine similarity of at least t have a squared distance of at most 2 - 2t. A random rotation
preserves that distance and distributes it evenly across the axes. When the axes are split into subspaces, at
least one subspace accounts for no more than its proportional share of the distance. Each subspace is therefore
range-joined with that distance bound, and the candidate pairs are verified against the full vectors.

Each subspace is partitioned into grid cells, with a resolution that increases with the vector count. A vector
is assigned to one primary cell and replicated (flagged ``GUEST``) to lower-numbered cells within the bound.
Rotated coordinates are quantised to integers and materialised, so all tasks agree on which subspace finds a
pair first.

Vectors within half the threshold angle of a common centroid form a clique. For dense groups, such as
near-duplicates, edges are therefore counted without enumerating the pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.llm.columns import AliasedInput
from titlemill.llm.linking import (
    GUEST,
    link_in_tiles,
    with_components,
    flag_largest_group,
)
from titlemill.operators.grouping import summarise
from titlemill.operators.ids import with_unique_ids
from titlemill.operators.skew import join_skewed_aggregate
from titlemill.operators.tasks import lengths_to_offsets, find_run_starts, ship_package
from titlemill.storage.workspace import (
    materialise,
    materialise_with_metrics,
    only_result_kept,
)

# L2 norm of a rotated vector, whose coordinates are quantised to 16-bit integers.
SCALE = 2**14
# Target maximum of primary vectors per cell. Each vector is weighted by ceil(dimensions / USUAL_DIMENSIONS).
BLOCK_VECTORS, USUAL_DIMENSIONS = 2**13, 64
# Maximum number of elements in a task's working arrays.
MAX_CHUNK_ELEMENTS = 2**20
# A group of vectors around one centroid is dense if it exceeds this fraction of a block.
DENSE_GROUP_FRACTION = 1 / 8

_CELL_KEY = ("space", "subspace", "cell")
_ASSIGNMENT_SCHEMA = (
    "node bigint, weight bigint, space bigint, subspace bigint, cell bigint, marks int"
)


def embedding_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    subspace_axes: int = 8,
    seed: int = 0,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Link vectors with the same label and dimension whose cosine similarity is at least ``threshold``.

    Returns one row per input row, with ``vec_id``, ``n_links`` (the number of other rows it matches),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether it has that id).
    Similarity is computed in double precision and there are no false negatives; ``subspace_axes`` and
    ``seed`` affect only performance.

    Each row is treated as a separate vector, so duplicate rows match each other. Null ids sort last. A row
    has no matches if its label or vector is null, or if the vector is empty, all zeros, or contains a null
    or non-finite value. Empty input returns an empty result. Other columns are ignored.
    """
    if subspace_axes < 1 or not -1 <= threshold <= 1:
        raise ValueError(
            "A subspace needs an axis, and a cosine lies between -1 and 1."
        )
    ship_package(vectors.sparkSession)
    rows = AliasedInput(vectors, vec_id=vec_id, vector=vector, label=label).rows
    return _run_similarity_join(
        rows, _SubspaceJoin(threshold, subspace_axes, seed, BLOCK_VECTORS)
    )


@dataclass(frozen=True)
class _SubspaceJoin:
    """Executor-side steps of the similarity join."""

    threshold: float
    axes: int
    seed: int
    block_vectors: int

    def rotate(self, vectors: pa.Array) -> pa.Array:
        """Convert each vector to a ``point`` by rotating it, scaling its norm to ``SCALE`` and quantising it."""
        values = vectors.flatten().to_numpy(False)
        lengths = vectors.value_lengths().to_numpy()
        points = np.empty(len(values), np.int16)
        for dimensions in np.unique(lengths):
            mask = np.repeat(lengths == dimensions, lengths)
            scaled, norms = _rescale_vectors(values[mask].reshape(-1, dimensions))
            points[mask] = np.rint(
                scaled
                / norms[:, None]
                @ _random_rotation(dimensions, self.seed)
                * SCALE
            ).ravel()
        return pa.ListArray.from_arrays(lengths_to_offsets(lengths), points)

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the cell assignments of every point in every subspace."""
        for batch in batches:
            batch = batch.sort_by("space")
            for space_rows in np.split(
                np.arange(len(batch)), find_run_starts(batch["space"].to_numpy())[1:]
            ):
                grid_depth = (
                    batch["population"][space_rows[0]].as_py() // self.block_vectors
                ).bit_length()
                for rows in _split_into_chunks(space_rows, 2**grid_depth):
                    yield from self._place_in_grid(batch.take(rows), grid_depth)

    def compare(
        self, tile: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield cross-clique edges for which the tile's subspace is the first to satisfy the distance bound."""
        points = _to_matrix(tile["point"].chunk(0))
        cliques = tile["clique"].to_numpy()
        vectors, norms = _rescale_vectors(_to_matrix(tile["vector"].chunk(0)))
        dimensions = points.shape[1]
        *previous, current = self._subspaces(points)[: tile["subspace"][0].as_py() + 1]
        for left_rows, right_rows in _range_join(
            current, left, right, self._budget(current.shape[1], dimensions)
        ):
            for pairs in _split_into_chunks(
                np.flatnonzero(cliques[left_rows] != cliques[right_rows]), dimensions
            ):
                a, b = left_rows[pairs], right_rows[pairs]
                for coords in previous:
                    is_new = _squared_norms(coords[a] - coords[b]) > self._budget(
                        coords.shape[1], dimensions
                    )
                    a, b = a[is_new], b[is_new]
                is_match = (
                    np.einsum("ij,ij->i", vectors[a], vectors[b])
                    / (norms[a] * norms[b])
                    >= self.threshold
                )
                yield a[is_match], b[is_match]

    def _place_in_grid(
        self, members: pa.RecordBatch, grid_depth: int
    ) -> Iterator[pa.RecordBatch]:
        points = _to_matrix(members["point"])
        dimensions = points.shape[1]
        for subspace, coords in enumerate(self._subspaces(points)):
            grid = _build_grid(coords.shape[1], grid_depth, SCALE / dimensions**0.5)
            row, cell, is_replica = _assign_cells(
                coords, grid, self._budget(coords.shape[1], dimensions)
            )
            node_cols = {
                name: members[name].take(row) for name in ("node", "weight", "space")
            }
            cell_cols = {
                "subspace": np.full(len(row), subspace),
                "cell": cell,
                "marks": np.int32(GUEST) * is_replica,
            }
            yield pa.record_batch(node_cols | cell_cols)

    def _subspaces(self, points: np.ndarray) -> list[np.ndarray]:
        return [
            points[:, start : start + self.axes]
            for start in range(0, points.shape[1], self.axes)
        ]

    def _budget(self, n_axes: int, dimensions: int) -> int:
        """Return a subspace's squared distance bound, padded for quantisation error on each axis."""
        radius = SCALE * ((2 - 2 * self.threshold) * n_axes / dimensions) ** 0.5
        return int((radius + n_axes**0.5) ** 2) + 1


@only_result_kept
def _run_similarity_join(rows: DataFrame, join: _SubspaceJoin) -> DataFrame:
    is_valid = "label IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    members = rows.selectExpr(
        "label",
        "vector",
        "named_struct('no_id', vec_id IS NULL, 'id', bigint(vec_id)) AS identity",
        f"IF({is_valid}, concat(xxhash64(label, vector), ':', xxhash64(size(vector), vector, label)), NULL) AS class_key",
    )
    class_aggs = {"label": "any_value(label)", "vector": "any_value(vector)"}
    classes = summarise(
        members.filter(is_valid),
        by="class_key",
        copies="count(*)",
        first="min(identity)",
        **class_aggs,
    )

    @F.arrow_udf("array<smallint>")
    def rotate_vectors(vectors: pa.Array) -> pa.Array:
        return join.rotate(vectors)

    classes = classes.withColumns(
        {"point": rotate_vectors("vector"), "dimensions": F.size("vector")}
    )
    classes = materialise(with_unique_ids(classes, "node"), "classes").selectExpr(
        "*", "true AS linked_within"
    )

    weighted = classes.selectExpr(
        "*", f"ceil(dimensions / {USUAL_DIMENSIONS}) AS weight"
    )
    spaces = summarise(
        weighted,
        by=("label", "dimensions"),
        space="min(node)",
        population="sum(weight)",
    )
    points = join_skewed_aggregate(weighted, spaces, ("label", "dimensions"))
    assignments = points.select(
        "node", "weight", "space", "population", "point"
    ).mapInArrow(join.place, _ASSIGNMENT_SCHEMA)
    edges = _find_edges(
        materialise(assignments, "placements"),
        classes.select("node", "copies", "point", "vector"),
        join,
    )
    return with_components(
        members.select("identity", "class_key"), classes, edges
    ).selectExpr(
        "identity.id AS vec_id",
        "n_links",
        "first.id AS component_id",
        "identity = first AS kept",
    )


def _find_edges(
    assignments: DataFrame, classes: DataFrame, join: _SubspaceJoin
) -> DataFrame:
    """Return all edges, including those within cliques, in the output schema of ``link_in_tiles``."""
    cell_sizes = summarise(
        assignments.filter("subspace = 0"), by=_CELL_KEY, members="count(*)"
    )
    dense_cells = cell_sizes.filter(
        f"members > {join.block_vectors * DENSE_GROUP_FRACTION}"
    )
    dense_cells, metrics = materialise_with_metrics(dense_cells, cells="count(*)")
    if not metrics.get("cells"):
        singletons = classes.selectExpr("*", "node AS clique")
        return link_in_tiles(
            assignments, _CELL_KEY, singletons, join.compare, join.block_vectors
        )

    dense_rows = assignments.join(dense_cells, list(_CELL_KEY), "left_semi").join(
        classes.drop("vector"), "node"
    )
    cliques = _find_cliques(
        materialise(
            dense_rows.selectExpr(
                "struct(space, cell) AS crowd", "node", "copies", "point"
            )
        ),
        join,
    )
    nodes = classes.join(cliques, "node", "left").selectExpr(
        *classes.columns, "coalesce(leader, node) AS clique"
    )
    assignments = flag_largest_group(
        assignments, _CELL_KEY, cliques.select("node", "leader")
    )
    return link_in_tiles(
        assignments, _CELL_KEY, nodes, join.compare, join.block_vectors
    ).unionByName(cliques)


def _find_cliques(members: DataFrame, join: _SubspaceJoin) -> DataFrame:
    """Find cliques of nodes near the centroid of each dense cell (``crowd``).

    Returns each such ``node`` with the ``leader`` of its largest clique and its edge count there (``links``).
    """
    coordinates = members.selectExpr("crowd", "posexplode(point) AS (axis, x)")
    sums = summarise(coordinates, by=("crowd", "axis"), total="double(sum(x))")
    centroids = summarise(
        sums, by="crowd", centre="sort_array(collect_list(struct(axis, total))).total"
    )

    def dot(a: str, b: str) -> str:
        return f"aggregate(zip_with({a}, {b}, (x, y) -> double(x) * y), 0D, (total, product) -> total + product)"

    # The subtracted term is an upper bound on the angular quantisation error, in radians.
    max_angle = f"{math.acos(join.threshold) / 2!r}D - sqrt(size(point)) / {SCALE}"
    norm_product = f"sqrt({dot('point', 'point')} * {dot('centre', 'centre')})"
    is_near = f"{max_angle} > 0 AND {dot('point', 'centre')} > cos({max_angle}) * {norm_product}"
    candidates = materialise(
        join_skewed_aggregate(members, centroids, "crowd")
        .filter(is_near)
        .select("crowd", "node", "copies")
    )

    sizes = summarise(candidates, by="crowd", size="count(*)").filter(
        f"size > {join.block_vectors * DENSE_GROUP_FRACTION}"
    )
    with_sizes = join_skewed_aggregate(candidates, sizes, "crowd")
    memberships = summarise(
        with_sizes, by=("node", "copies"), crowd="max(struct(size, crowd)).crowd"
    )
    totals = summarise(
        memberships, by="crowd", leader="min(node)", all_copies="sum(copies)"
    )
    edge_counts = join_skewed_aggregate(memberships, totals, "crowd").selectExpr(
        "node", "leader", "all_copies - copies AS links"
    )
    return materialise(edge_counts.filter("links > 0"), "cliques")


def _range_join(
    points: np.ndarray, left: np.ndarray, right: np.ndarray, max_sq_dist: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs within ``max_sq_dist`` by sweeping along the last axis, which has the fewest grid splits."""
    is_self_join = left[0] == right[0]
    left, right = (
        rows[np.argsort(points[rows, -1], kind="stable")] for rows in (left, right)
    )
    # Append the squared norm so that one matrix product gives every target-dependent term of the distance.
    targets = np.column_stack([-2 * points[right], _squared_norms(points[right])])
    sweep_coords = points[right, -1]
    radius = max_sq_dist**0.5 + 1
    for indices in _split_into_chunks(np.arange(len(left)), len(right)):
        probes = points[left[indices]]
        low, high = np.searchsorted(
            sweep_coords, [probes[0, -1] - radius, probes[-1, -1] + radius]
        )
        low = indices[0] if is_self_join else low
        products = np.column_stack([probes, np.ones(len(probes))]) @ targets[low:high].T
        a, b = np.divmod(
            np.flatnonzero(products <= (max_sq_dist - _squared_norms(probes))[:, None]),
            max(high - low, 1),
        )
        a, b = indices[a], low + b
        unique_pairs = a < b if is_self_join else slice(None)
        yield left[a[unique_pairs]], right[b[unique_pairs]]


def _build_grid(n_axes: int, grid_depth: int, spread: float) -> list[np.ndarray]:
    """Return bin boundaries per axis, bisecting the axes round-robin at the quantiles of a rotated coordinate."""
    bins_per_axis = [
        2 ** len(range(axis, grid_depth, n_axes)) for axis in range(n_axes)
    ]
    return [
        np.rint([NormalDist(0, spread).inv_cdf(i / n_bins) for i in range(1, n_bins)])
        for n_bins in bins_per_axis
    ]


def _assign_cells(
    points: np.ndarray, grid: list[np.ndarray], max_sq_dist: int
) -> tuple[np.ndarray, ...]:
    """Assign each point to its primary cell and to lower-numbered cells within ``max_sq_dist``.

    Returns parallel arrays of row indices, cell ids and replica flags.
    """
    row = np.arange(len(points))
    sq_dist = np.zeros(len(points))
    primary_cell = cell = np.zeros(len(points), np.int64)
    for axis, splits in enumerate(grid):
        coords = points[row, axis, None]
        gaps = np.maximum(
            np.maximum(np.r_[-np.inf, splits] - coords, coords - np.r_[splits, np.inf]),
            0,
        )
        totals = sq_dist[:, None] + gaps**2
        in_range, bin_idx = np.nonzero(totals <= max_sq_dist)
        row = row[in_range]
        cell = cell[in_range] * (len(splits) + 1) + bin_idx
        sq_dist = totals[in_range, bin_idx]
        primary_cell = primary_cell * (len(splits) + 1) + np.searchsorted(
            splits, points[:, axis], "right"
        )
    mask = cell <= primary_cell[row]
    return row[mask], cell[mask], (cell != primary_cell[row])[mask]


@lru_cache(maxsize=4)
def _random_rotation(dimensions: int, seed: int) -> np.ndarray:
    orthogonal, triangular = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((dimensions, dimensions))
    )
    return orthogonal * np.sign(np.diag(triangular))


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, scaled by powers of two to avoid overflow or underflow when squaring."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt(_squared_norms(vectors))


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(False).reshape(len(lists), -1).astype(np.float64)


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _split_into_chunks(values: np.ndarray, elements_per_value: int) -> list[np.ndarray]:
    chunk_size = max(MAX_CHUNK_ELEMENTS // elements_per_value, 1)
    return [
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    ]
