"""Rank each node's two-hop neighbours by exact path count."""

from pyspark.sql import DataFrame

from titlemill.operators.grouping import summarise
from titlemill.operators.skew import join_skewed_aggregate, top_n_per_key
from titlemill.storage.workspace import materialise

# A node is a hub if its out-degree exceeds HUB_LINKS or more than HUB_PATHS paths pass through it.
HUB_LINKS, HUB_PATHS = 200, 4_000_000
# Base of the logarithm used to bucket hubs into levels by out-degree.
LEVEL_FACTOR = 4

_RANK_ORDER = "paths DESC, target"


def top_two_hop_targets(
    links: DataFrame, top: int, hub_links: int = HUB_LINKS, hub_paths: int = HUB_PATHS
) -> DataFrame:
    """Return the ``top`` two-hop targets per ``source``, ranked by ``paths`` and then by id.

    The source itself and its direct targets are excluded. Paths through non-hub nodes are enumerated.
    A hub would produce in-degree times out-degree rows, so its paths are counted without enumerating them.
    """
    endpoints = links.selectExpr("stack(2, source, 1, target, 0) AS (source, leaves)")
    degrees = summarise(
        endpoints, by="source", degree="sum(leaves)", links_in="sum(1 - leaves)"
    ).selectExpr(
        "source",
        "degree",
        f"degree > {hub_links} OR double(degree) * links_in > {hub_paths} AS is_hub",
    )
    if degrees.filter("is_hub").isEmpty():
        paths = links.toDF("source", "middle").join(
            links.toDF("middle", "target"), "middle"
        )
        path_counts = summarise(paths, by=["source", "target"], paths="count(*)")
    else:
        path_counts = _count_paths_around_hubs(
            links, materialise(degrees), top, hub_links
        )
    candidates = path_counts.filter("source != target").join(
        links, ["source", "target"], "left_anti"
    )
    return top_n_per_key(candidates, "source", _RANK_ORDER, top)


def _count_paths_around_hubs(
    links: DataFrame, degrees: DataFrame, top: int, hub_links: int
) -> DataFrame:
    """Count the paths for every pair that could rank among a source's top targets.

    A source's first hops are grouped into levels, from its largest hubs down to its non-hub nodes.
    Sources with the same hubs down to a level share that level, and only its ``owner`` enumerates its
    paths. Counts from higher levels are looked up for those targets, so a large hub is not expanded
    again for each set of smaller hubs. A target that no lower level reaches can qualify only if it ranks
    near the top of its level, since only the source and its direct targets can be excluded ahead of it.
    """
    num_slices_expr = f"ceil(degree / {hub_links})"
    hubs = degrees.filter("is_hub").selectExpr(
        "source AS middle", f"{num_slices_expr} AS slices", "degree AS hub_degree"
    )
    level_expr = f"IF(slices IS NOT NULL AND degree <= {hub_links}, 1 + floor(log({LEVEL_FACTOR}, hub_degree)), 0) AS level"
    edges = (
        links.toDF("source", "middle")
        .join(degrees, "source")
        .join(hubs, "middle", "left")
    )
    edges = materialise(
        edges.selectExpr("source", "middle", "degree", "slices", level_expr)
    )
    levels = materialise(_build_levels(edges))
    owned_levels = levels.filter("source = owner").select("source", "level", "above")

    # Salt each hub's outgoing edges to spread the paths through it across many tasks.
    second_hops = edges.selectExpr(
        "source AS middle",
        "middle AS target",
        f"pmod(xxhash64(middle), {num_slices_expr}) AS slice",
    )
    first_hops = edges.join(owned_levels, ["source", "level"], "left_semi")
    salted_hops = first_hops.selectExpr(
        "source", "level", "middle", "explode(sequence(0, nvl(slices, 1) - 1)) AS slice"
    )
    keys = ["source", "level", "target"]
    level_counts = materialise(
        summarise(
            salted_hops.join(second_hops, ["middle", "slice"]),
            by=keys,
            paths="count(*)",
        )
    )

    lookups = level_counts.join(owned_levels, ["source", "level"]).selectExpr(
        *keys, "explode(above) AS upper"
    )
    upper_counts = lookups.join(
        level_counts.selectExpr("struct(source, level) AS upper", "target", "paths"),
        ["upper", "target"],
    )
    totals = materialise(
        summarise(
            level_counts.unionByName(upper_counts.drop("upper")),
            by=keys,
            paths="sum(paths)",
        )
    )

    top_per_level = top_n_per_key(
        totals.filter("level > 0"), "source, level", _RANK_ORDER, hub_links + 1 + top
    )
    shared_rankings = join_skewed_aggregate(
        levels, top_per_level.withColumnRenamed("source", "owner"), ["owner", "level"]
    )
    candidates = shared_rankings.filter(f"place <= degree + 1 + {top}").select(
        totals.columns
    )
    return summarise(
        totals.filter("level = 0").union(candidates),
        by=["source", "target"],
        paths="max(paths)",
    )


def _build_levels(edges: DataFrame) -> DataFrame:
    """Return one row per ``source`` and ``level``, with its ``owner`` and the owners and levels ``above`` it."""
    window_spec = "PARTITION BY source ORDER BY level DESC"
    hubs_expr = "sort_array(collect_list(IF(level > 0, middle, NULL)))"
    cumulative_hubs_expr = f"IF(level > 0, flatten(collect_list(hubs) OVER ({window_spec})), array(source)) AS hubs"
    levels = summarise(
        edges, by=["source", "degree", "level"], hubs=hubs_expr
    ).selectExpr("* EXCEPT (hubs)", cumulative_hubs_expr)
    owners = summarise(levels, by=["hubs", "level"], owner="min(source)")
    preceding_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return join_skewed_aggregate(levels, owners, ["hubs", "level"]).selectExpr(
        "source",
        "degree",
        "level",
        "owner",
        f"collect_list(struct(owner AS source, level)) {preceding_window} AS above",
    )
