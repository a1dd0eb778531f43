"""Iterative message-passing graph algorithms."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from titlemill.operators.components import symmetrise_edges
from titlemill.operators.grouping import summarise
from titlemill.operators.skew import join_skewed_aggregate
from titlemill.storage.workspace import (
    delete_materialised,
    materialise,
    materialise_with_metrics,
)

logger = logging.getLogger(__name__)

# A node's edges are salted into slices of about this size to spread them across tasks.
SLICE_LINKS = 256
# Above this degree, a node's vote is divided among its neighbours, so hubs cannot dominate the graph.
FULL_VOTE_DEGREE = 20


def page_rank(
    nodes: DataFrame, links: DataFrame, passes: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` over a fixed number of iterations.

    Scores start at 1 and their sum is preserved: the scores of dangling nodes are redistributed to all nodes.
    """
    degree_increments = nodes.selectExpr("node", "0 AS links").union(
        links.selectExpr("source", "1")
    )
    dangling_expr = "coalesce(avg(IF(degree = 0, score, 0)), 0)"
    initial, metrics = materialise_with_metrics(
        summarise(degree_increments, by="node", degree="sum(links)", score="1D"),
        stranded=dangling_expr,
    )
    scores = initial
    all_nodes = initial.selectExpr("node", "degree", "0D")
    with sender(links, initial) as send:
        for _ in range(passes):
            contributions = send(scores).selectExpr(
                "target AS node", "0L AS links", "score / degree AS share"
            )
            score_expr = f"{1 - damping!r}D + {damping!r}D * (sum(share) + {metrics['stranded']!r}D)"
            new_scores = summarise(
                contributions.union(all_nodes),
                by="node",
                degree="sum(links)",
                score=score_expr,
            )
            previous = scores
            scores, metrics = materialise_with_metrics(
                new_scores, stranded=dangling_expr
            )
            if previous is not initial:
                delete_materialised(previous)
    return scores.drop("degree")


def propagate_labels(links: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Assign a community ``label`` to each ``node`` with an edge by label propagation, ignoring direction.

    Every node starts with its own label and repeatedly adopts the label with the most votes among itself
    and its neighbours, until the fraction of nodes that change is at most ``tolerance``. Votes are
    integers and ties go to the lower label, so the result does not depend on the partitioning.

    There is no iteration limit: the vote always converges or oscillates between two states
    (Poljak and Sůra, 1983). If it oscillates, iteration stops with a warning.
    """
    with_self_loops = symmetrise_edges(links).selectExpr(
        "source", "explode(array(target, source)) AS target"
    )
    edges = materialise(with_self_loops.distinct())
    labels = initial = summarise(
        edges,
        by="source AS node",
        degree="count(*)",
        label="source",
        old_label="bigint(NULL)",
    )
    with sender(edges, initial) as send:
        while True:
            vote_totals = summarise(
                send(labels),
                by=["target", "label"],
                votes=f"sum({10**12}L div greatest(degree, {FULL_VOTE_DEGREE}))",
                voters="count(*)",
                before="max(IF(node = target, label, NULL))",
                twice_before="max(IF(node = target, old_label, NULL))",
            )
            new_labels = summarise(
                vote_totals,
                by="target AS node",
                degree="sum(voters)",
                label="min(struct(-votes, label)).label",
                old_label="max(before)",
                older_label="max(twice_before)",
            )
            previous = labels
            labels, metrics = materialise_with_metrics(
                new_labels,
                changed="coalesce(avg(int(label != old_label)), 0)",
                alternates="every(label <=> older_label)",
            )
            if previous is not initial:
                delete_materialised(previous)
            if metrics["changed"] <= tolerance:
                break
            if metrics["alternates"]:
                logger.warning(
                    "The labels do not settle: %.1f%% of the nodes alternate.",
                    100 * metrics["changed"],
                )
                break
    return labels.select("node", "label")


@contextmanager
def sender(
    links: DataFrame, degrees: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins rows with ``node`` and ``degree`` columns to each node's edge targets.

    The edges are partitioned once and cached, so each iteration shuffles only the much smaller node table.
    """
    num_slices_expr = f"(coalesce(degree, 0) div {SLICE_LINKS} + 1)"
    hubs = degrees.filter(f"degree >= {SLICE_LINKS}").select("node", "degree")
    salted_edges = join_skewed_aggregate(
        links.toDF("node", "target"), hubs, "node", "left"
    ).selectExpr(
        "node", "target", f"pmod(xxhash64(target), {num_slices_expr}) AS slice"
    )
    cached_edges = (
        salted_edges.repartition("node", "slice")
        .sortWithinPartitions("node", "slice")
        .persist()
    )

    def send(nodes: DataFrame) -> DataFrame:
        salted_nodes = nodes.selectExpr(
            "*", f"explode(sequence(0L, {num_slices_expr} - 1)) AS slice"
        )
        return cached_edges.join(salted_nodes, ["node", "slice"])

    try:
        yield send
    finally:
        cached_edges.unpersist()
