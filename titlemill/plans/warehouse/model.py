"""Warehouse data model: a parent table of job titles and a child table of their related titles."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from titlemill.operators.constraints import (
    check_foreign_key,
    check_not_null,
    check_unique_ids,
    check_unique_key,
    enforce_constraints,
)
from titlemill.sources.datasets import JOB_TITLES, RELATED_TITLES, table_path
from titlemill.storage.tables import Change, Table, TableSet


class Warehouse(TableSet):
    """The warehouse tables stored in a directory."""

    # Publish parents first so SQL readers never see a new child row without its parent.
    shown = (JOB_TITLES, RELATED_TITLES)

    @classmethod
    def copy_of(cls, spark: SparkSession, data_dir: str, *tables: Table) -> Self:
        """Create a scratch warehouse from tables in ``data_dir``, by default the parent and child tables."""
        warehouse = cls.scratch(spark)
        txn = warehouse.begin()
        for table in tables or cls.shown:
            txn.copy_from(table, table_path(data_dir, table.name))
        txn.publish()
        return warehouse


def parent_violations(parents: DataFrame) -> dict[str, DataFrame]:
    """Return the constraint checks for ``job_titles``, keyed by rule name."""
    return {
        "job_titles required values": check_not_null(parents, *JOB_TITLES.columns),
        "job_titles primary key": check_unique_key(parents, "job_title"),
    }


def child_violations(children: DataFrame, parents: DataFrame) -> dict[str, DataFrame]:
    """Return the constraint checks for ``related_titles``, keyed by rule name."""
    return {
        "related_titles required values": check_not_null(
            children, *RELATED_TITLES.columns
        ),
        "related_titles primary key": check_unique_ids(children, "id"),
        "related_titles foreign key": check_foreign_key(children, parents, "job_title"),
    }


def audit_load(txn: Change) -> None:
    """Enforce constraints on the parent table and the child rows written in this transaction.

    Existing child rows are skipped so that previously published violations do not block new loads.
    """
    parents = txn.read(JOB_TITLES)
    children = txn.written(RELATED_TITLES)
    enforce_constraints(
        parent_violations(parents) | child_violations(children, parents)
    )
