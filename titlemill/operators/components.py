"""Connected components by iterative graph contraction."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from titlemill.operators.grouping import summarise
from titlemill.operators.skew import join_skewed_aggregate
from titlemill.operators.tasks import ship_package
from titlemill.storage.workspace import (
    delete_materialised,
    materialise,
    materialise_with_metrics,
)

# Number of edges a task buffers for each local union-find, regardless of partition size.
LINKS_IN_MEMORY = 2_000_000


def symmetrise_edges(links: DataFrame) -> DataFrame:
    """Return every ``source``-``target`` edge in both directions."""
    return links.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` with an edge to the representative node of its ``component``. Edges are undirected.

    Each iteration partitions the edges by node, and each task runs a local union-find that picks roots
    by pseudorandom priority. The contracted graph of roots has the same components and, in expectation,
    a constant fraction of the nodes. The number of iterations therefore grows with the logarithm of a
    component's size rather than with its diameter, and each is cheaper than the last. The edges of a
    high-degree node may be split across tasks.
    """
    ship_package(links.sparkSession)
    emit_roots = partial(_emit_local_roots, LINKS_IN_MEMORY)
    levels: list[DataFrame] = []
    while True:
        priority_exprs = (
            f"xxhash64({endpoint}, {len(levels)}) AS {endpoint}_lot"
            for endpoint in ("source", "target")
        )
        rebalanced_df = (
            symmetrise_edges(links)
            .hint("rebalance", "source")
            .selectExpr("*", *priority_exprs)
        )
        local_roots_df = rebalanced_df.mapInArrow(
            emit_roots, "node bigint, leader bigint, lot bigint"
        )
        roots_df = materialise(
            summarise(local_roots_df, by="node", component="min_by(leader, lot)")
        )
        root_edges_df = (
            links.join(roots_df.toDF("source", "a"), "source")
            .join(roots_df.toDF("target", "b"), "target")
            .filter("a != b")
            .selectExpr("least(a, b) AS source", "greatest(a, b) AS target")
            .distinct()
        )
        contracted_df, metrics = materialise_with_metrics(
            root_edges_df, links="count(*)"
        )
        if levels:
            delete_materialised(links)
        levels.append(roots_df)
        links = contracted_df
        if not metrics["links"]:
            delete_materialised(links)
            return reduce(_resolve_roots, reversed(levels))


def union_components(leader: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each ``a[i]`` with ``b[i]`` in ``leader``, which maps every index to the lowest index in its component."""
    while (roots_differ := leader[a] != leader[b]).any():
        a = leader[a[roots_differ]]
        b = leader[b[roots_differ]]
        np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(leader, grandparents := leader[leader]):
            leader = grandparents
    return leader


def _resolve_roots(coarse: DataFrame, fine: DataFrame) -> DataFrame:
    resolved_df = join_skewed_aggregate(
        fine, coarse.toDF("component", "final"), "component", "left"
    )
    return resolved_df.selectExpr("node", "coalesce(final, component) AS component")


def _emit_local_roots(
    at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += len(batch)
        if n_edges >= at_once:
            yield _find_local_roots(buffer)
            buffer, n_edges = [], 0
    if buffer:
        yield _find_local_roots(buffer)


def _find_local_roots(links: list[pa.RecordBatch]) -> pa.RecordBatch:
    source, target, source_priority, target_priority = (
        column.to_numpy() for column in pa.Table.from_batches(links)
    )
    nodes, first_indices, endpoint_indices = np.unique(
        np.r_[source, target], return_index=True, return_inverse=True
    )
    priorities = np.r_[source_priority, target_priority][first_indices]
    priority_order = np.argsort(priorities, kind="stable")
    nodes = nodes[priority_order]
    priorities = priorities[priority_order]
    roots = union_components(
        np.arange(len(nodes)),
        *np.split(np.argsort(priority_order)[endpoint_indices], 2),
    )
    return pa.record_batch(
        {"node": nodes, "leader": nodes[roots], "lot": priorities[roots]}
    )
