"""Initialise staging and the warehouse before any other job runs."""

from pyspark.sql import DataFrame

from titlemill.operators.constraints import enforce_constraints
from titlemill.plans.intake.staging import IMPORT_LOG, Staging
from titlemill.plans.warehouse.model import Warehouse, parent_violations
from titlemill.sources.datasets import JOB_TITLES
from titlemill.storage import catalog


def initialise_tables(
    staging: Staging,
    warehouse: Warehouse,
    base_titles: DataFrame | None = None,
    reset: bool = False,
) -> None:
    """Create any missing namespaces and tables, and seed an empty parent table with ``base_titles``.

    Non-empty tables are left unchanged, so this is safe to rerun. ``reset`` is for
    development: it drops and recreates the warehouse's own tables. Other tables in the
    namespace and the files of earlier versions are preserved.
    """
    staging.show()
    if staging.current().paths(IMPORT_LOG):
        staging.show_feeds(staging.log())
    transaction = warehouse.begin()
    if reset:
        if warehouse.namespace:
            for table in warehouse.shown:
                catalog.drop_table(warehouse.spark, warehouse.namespace, table.name)
        transaction.clear_all()
    if base_titles is not None and transaction.read(JOB_TITLES).isEmpty():
        transaction.write(replace={JOB_TITLES: base_titles})
        enforce_constraints(parent_violations(transaction.read(JOB_TITLES)))
    transaction.publish()
