"""Structural analysis of the job title graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.operators.components import connected_components
from titlemill.operators.grouping import summarise
from titlemill.operators.paths import find_chain_roots, shortest_distances_to
from titlemill.operators.propagation import page_rank, propagate_labels
from titlemill.operators.skew import join_skewed_aggregate
from titlemill.operators.two_steps import top_two_hop_targets
from titlemill.plans.analysis.views import MANAGER
from titlemill.plans.network.graph import (
    TitleGraph,
    get_title_edges,
    filter_valid_titles,
)


def families(graph: TitleGraph) -> DataFrame:
    """Assign each title to its family (connected component)."""
    return _with_group_stats(graph, connected_components(graph.links)).selectExpr(
        "job_title",
        "first_title AS family",
        "titles AS family_size",
        "profiles AS family_count",
    )


def communities(graph: TitleGraph) -> DataFrame:
    """Assign each title to a densely connected community using label propagation."""
    return _with_group_stats(graph, propagate_labels(graph.links)).selectExpr(
        "job_title", "first_title AS community", "titles AS community_size"
    )


def centrality(graph: TitleGraph, passes: int = 10) -> DataFrame:
    """Compute each title's PageRank ``score``, which is high if high-scoring titles link to it."""
    scores = page_rank(graph.nodes, graph.links, passes)
    return graph.nodes.join(scores, "node").select("job_title", "score")


def hops_to(graph: TitleGraph, goal: str = MANAGER) -> DataFrame:
    """Return each title's shortest-path distance to ``goal`` and the next title on that path."""
    distances = shortest_distances_to(
        graph.nodes.filter(F.col("job_title") == goal).select("node"), graph.links
    )
    neighbour_distances = join_skewed_aggregate(
        graph.links, distances.toDF("target", "hops"), "target"
    )
    next_hops = summarise(
        neighbour_distances, by="source AS node", best="min(struct(hops, target))"
    ).select("node", "best.*")
    is_goal = F.col("job_title") == goal
    return graph.nodes.join(
        graph.with_title(next_hops, "target", "next_title"), "node", "left"
    ).select(
        "job_title",
        "pdl_count",
        F.when(is_goal, 0).otherwise(F.expr("int(hops) + 1")).alias("hops"),
        F.when(~is_goal, F.col("next_title")).alias("next_title"),
    )


def roll_up_titles(job_titles: DataFrame, related_titles: DataFrame) -> DataFrame:
    """Map each title to a root by following the most common related title while the count increases."""
    titles = filter_valid_titles(job_titles)
    most_common = summarise(
        get_title_edges(related_titles).join(
            titles.toDF("related_title", "profiles"), "related_title"
        ),
        by="job_title AS source",
        target="min(struct(-bigint(profiles), related_title)).related_title",
        profiles="max(profiles)",
    )
    rollup_edges = most_common.join(titles.toDF("source", "own"), "source").filter(
        "profiles > own"
    )
    with_roots = titles.join(
        find_chain_roots(rollup_edges).withColumnRenamed("node", "job_title"),
        "job_title",
        "left",
    )
    mapped = with_roots.selectExpr("*", "coalesce(root, job_title) AS root_title")
    totals = summarise(mapped, by="root_title", root_total="sum(pdl_count)")
    return join_skewed_aggregate(mapped, totals, "root_title").selectExpr(
        "job_title", "root_title", "int(coalesce(depth, 0)) AS depth", "root_total"
    )


def suggestions(graph: TitleGraph, top: int = 3) -> DataFrame:
    """Return each title's top two-hop neighbours by path count, excluding titles it already lists."""
    top_targets = graph.with_title(
        top_two_hop_targets(graph.links, top), "source", "job_title"
    )
    with_titles = graph.with_title(top_targets, "target", "suggested_title")
    return with_titles.select("job_title", "place", "suggested_title", "paths")


def _with_group_stats(graph: TitleGraph, groups: DataFrame) -> DataFrame:
    """Add each group's first title, size and profile total. Unassigned titles form singleton groups."""
    assignments = graph.nodes.join(groups.toDF("node", "placed_in"), "node", "left")
    members = assignments.selectExpr("*", "coalesce(placed_in, node) AS grouped_as")
    totals = summarise(
        members,
        by="grouped_as",
        first_title="min(job_title)",
        titles="count(*)",
        profiles="sum(pdl_count)",
    )
    return join_skewed_aggregate(members, totals, "grouped_as")
