"""Idempotent repairs for two data quality issues that legacy loads left in the warehouse."""

from pyspark.sql import DataFrame

from titlemill.functions.text import collapse_white_space
from titlemill.operators.grouping import summarise
from titlemill.operators.paths import find_chain_roots
from titlemill.operators.skew import (
    join_skewed_aggregate,
    with_next_value,
    with_order_block,
)
from titlemill.plans.warehouse.model import Warehouse
from titlemill.sources.datasets import JOB_TITLES, PAIR, RELATED_TITLES
from titlemill.storage.tables import Table
from titlemill.storage.workspace import temporary_steps

REJOINED_ROWS = Table("rejoined_rows", {**RELATED_TITLES.columns, "pieces": "bigint"})
MERGED_VARIANTS = Table(
    "merged_variants", {**JOB_TITLES.columns, "merged_into": "string"}
)


def rejoin_title_fragments(warehouse: Warehouse) -> DataFrame:
    """Reassemble related titles that were split on commas, and return the repaired rows.

    Related titles are stored trimmed, so a value with a leading space, such as ``" sales"``, continues
    the previous row in id order, provided both have the same job title. Ids may have gaps.
    """
    transaction = warehouse.begin()
    children = transaction.read(RELATED_TITLES)
    fragments = children.filter("startswith(related_title, ' ')").withColumnRenamed(
        "id", "node"
    )
    is_fragment_expr = "startswith(related_title, ' ') AS is_piece"
    bucketed_df = with_order_block(
        children.selectExpr("id", "job_title", is_fragment_expr, "0 AS whole_table"),
        "id",
    )
    with_next_df = with_next_value(
        bucketed_df, "whole_table", ["id"], "struct(id, job_title, is_piece)"
    )
    fragment_links = with_next_df.filter("next.is_piece AND next.job_title = job_title")
    with temporary_steps(warehouse.spark):
        chain_roots = find_chain_roots(
            fragment_links.selectExpr("next.id AS source", "id AS target")
        )
        fragments_by_root = summarise(
            fragments.join(chain_roots, "node"),
            by="root AS id",
            rest="sort_array(collect_list(struct(depth, related_title))).related_title",
        )
        repaired_rows = children.join(fragments_by_root, "id").selectExpr(
            "id",
            "job_title",
            "concat_ws(',', related_title, rest) AS related_title",
            "size(rest) + 1 AS pieces",
        )
        transaction.write(append={REJOINED_ROWS: repaired_rows})
        repaired_rows = transaction.written(REJOINED_ROWS)
        if repaired_rows.isEmpty():
            return repaired_rows
        unchanged_rows = children.join(
            chain_roots.selectExpr("explode(array(node, root)) AS id"),
            "id",
            "left_anti",
        )
        transaction.write(
            replace={RELATED_TITLES: unchanged_rows.union(repaired_rows.drop("pieces"))}
        )
    transaction.publish()
    return repaired_rows


def merge_variants(warehouse: Warehouse) -> DataFrame:
    """Merge job titles that differ only in whitespace, and return the removed variants.

    The canonical title is the variant with normalised whitespace, or else the one with the highest
    profile count. It keeps its own count and inherits any missing related titles from the others.
    References to the other variants are remapped to it, unless that would create a duplicate pair.
    """
    transaction = warehouse.begin()
    parents = transaction.read(JOB_TITLES)
    children = transaction.read(RELATED_TITLES)
    normalised_titles = parents.selectExpr(
        "*", f"{collapse_white_space('job_title')} AS tidy"
    )
    canonical_titles = summarise(
        normalised_titles,
        by="tidy",
        variants="count(*)",
        merged_into="min(struct(job_title != tidy, -bigint(pdl_count), job_title)).job_title",
    )
    variants = join_skewed_aggregate(
        normalised_titles, canonical_titles.filter("variants > 1"), "tidy"
    )
    transaction.write(
        append={MERGED_VARIANTS: variants.filter("job_title != merged_into")}
    )

    merged_variants = transaction.written(MERGED_VARIANTS)
    if merged_variants.isEmpty():
        return merged_variants
    mapped_df = children
    for column in PAIR:
        mapped_df = mapped_df.join(
            merged_variants.select("job_title", "merged_into").toDF(
                column, f"new_{column}"
            ),
            column,
            "left",
        )
    is_remapped = "new_job_title IS NOT NULL OR new_related_title IS NOT NULL"
    unchanged_rows = mapped_df.filter(f"NOT ({is_remapped})").select(
        *RELATED_TITLES.columns
    )
    new_pair_exprs = [
        f"coalesce(new_{column}, {column}) AS {column}" for column in PAIR
    ]
    new_pairs = summarise(
        mapped_df.filter(is_remapped), by=new_pair_exprs, id="min(id)"
    ).join(children, list(PAIR), "left_anti")
    transaction.write(
        replace={
            JOB_TITLES: parents.join(merged_variants, "job_title", "left_anti"),
            RELATED_TITLES: unchanged_rows.unionByName(new_pairs),
        }
    )
    transaction.publish()
    return merged_variants
