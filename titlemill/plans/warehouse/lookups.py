"""Integer keys in place of repeated title strings: the lookup table and the star schema."""

from pyspark.sql import DataFrame

from titlemill.operators.constraints import check_foreign_key, enforce_constraints
from titlemill.operators.grouping import summarise
from titlemill.operators.ids import with_ids_above, with_unique_ids
from titlemill.plans.warehouse.model import Warehouse
from titlemill.sources.datasets import JOB_TITLES, RELATED_TITLES, TITLE_LOOKUP
from titlemill.storage.tables import Snapshot, Table
from titlemill.storage.workspace import temporary_steps

TITLE_DIMENSION = Table(
    "dim_title", {"title_id": "bigint", "title": "string", "pdl_count": "int"}
)
RELATION_FACTS = Table(
    "fact_relation",
    {"id": "bigint", "job_title_id": "bigint", "related_title_id": "bigint"},
)


def get_titles_in_use(snapshot: Snapshot) -> DataFrame:
    """Return each distinct title in either table, with its count if it has a parent row."""
    parents = snapshot.read(JOB_TITLES).toDF("title", "pdl_count")
    child_titles = snapshot.read(RELATED_TITLES).selectExpr(
        "explode(array(job_title, related_title))", "NULL"
    )
    return summarise(
        parents.union(child_titles), by="title", pdl_count="max(pdl_count)"
    )


def extend_lookup(warehouse: Warehouse) -> DataFrame:
    """Append missing titles to the lookup table, with ids above its current maximum.

    Returns the updated table with each title's ``old_id`` and an ``in_use`` flag.
    """
    txn = warehouse.begin()
    lookup = txn.read(TITLE_LOOKUP)
    used_titles = get_titles_in_use(txn).selectExpr("title", "true AS in_use")
    new_titles = used_titles.join(lookup, "title", "left_anti")
    with temporary_steps(warehouse.spark):
        txn.write(append={TITLE_LOOKUP: with_ids_above(new_titles, lookup, "title_id")})
    txn.publish()

    existing = lookup.join(used_titles, "title", "left").selectExpr(
        "title", "title_id", "title_id AS old_id", "in_use IS NOT NULL AS in_use"
    )
    return existing.union(
        txn.written(TITLE_LOOKUP).selectExpr("title", "title_id", "NULL", "true")
    )


def build_star_schema(warehouse: Warehouse) -> Snapshot:
    """Publish a title dimension and a fact table of integer keys in one transaction."""
    txn = warehouse.begin()
    txn.write(
        replace={TITLE_DIMENSION: with_unique_ids(get_titles_in_use(txn), "title_id")}
    )
    title_keys = txn.read(TITLE_DIMENSION).select("title", "title_id")
    facts = (
        txn.read(RELATED_TITLES)
        .join(title_keys.toDF("job_title", "job_title_id"), "job_title", "left")
        .join(
            title_keys.toDF("related_title", "related_title_id"),
            "related_title",
            "left",
        )
    )
    txn.write(replace={RELATION_FACTS: facts})

    foreign_keys = txn.read(RELATION_FACTS).selectExpr(
        "explode(array(job_title_id, related_title_id)) AS title_id"
    )
    enforce_constraints(
        {
            "fact_relation foreign keys": check_foreign_key(
                foreign_keys, title_keys, "title_id"
            )
        }
    )
    return txn.publish()


def decoded_facts(snapshot: Snapshot) -> DataFrame:
    """Join the fact table to the dimension to add both titles and the job title's count."""
    dimension = snapshot.read(TITLE_DIMENSION)
    return (
        snapshot.read(RELATION_FACTS)
        .join(
            dimension.toDF("job_title_id", "job_title", "pdl_count"),
            "job_title_id",
            "left",
        )
        .join(
            dimension.drop("pdl_count").toDF("related_title_id", "related_title"),
            "related_title_id",
            "left",
        )
        .select(*RELATION_FACTS.columns, "job_title", "related_title", "pdl_count")
    )
