"""Incrementally update the warehouse and its top-ten ranking from streaming data."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from titlemill.operators.grouping import summarise
from titlemill.plans.analysis.views import TOP
from titlemill.plans.warehouse.increments import add_batch
from titlemill.plans.warehouse.model import Warehouse
from titlemill.storage.tables import Change, Table, TableSet
from titlemill.streaming.runner import start_job

TOP_TITLES = Table("top_titles", {"job_title": "string", "count": "bigint"})


def load_warehouse(
    staged_df: DataFrame, warehouse: Warehouse, interval: timedelta | None = None
) -> StreamingQuery:
    """Insert new titles and title pairs from a stream of staged rows into the two warehouse tables, without duplicates."""
    return start_job("warehouse_load", staged_df, warehouse, add_batch, interval)


def track_top_titles(
    related_titles_df: DataFrame,
    job_titles_df: DataFrame,
    tables: TableSet,
    interval: timedelta | None = None,
    top: int = TOP,
) -> StreamingQuery:
    """Update ``TOP_TITLES``, the job titles with the most streamed child rows, after each micro-batch.

    Counts never decrease, so the only candidates are the previous top titles and the titles whose
    count just changed. Until rows arrive, the table holds the first titles in sort order with a count of 0.
    """
    known_titles_df = job_titles_df.selectExpr("job_title", "true AS known")

    def select_top_titles(counts_df: DataFrame) -> DataFrame:
        return counts_df.orderBy(F.desc("count"), "job_title").limit(top)

    def update_top_titles(batch_df: DataFrame, transaction: Change) -> None:
        # Use a left join so the whole batch is read even if the parent table is empty.
        updated_counts_df = batch_df.join(
            known_titles_df, "job_title", "left"
        ).selectExpr("job_title", "IF(known, count, -1) AS count")
        candidates_df = (
            transaction.read(TOP_TITLES)
            .union(select_top_titles(updated_counts_df).filter("count >= 0"))
            .coalesce(1)
        )
        transaction.write(
            replace={
                TOP_TITLES: select_top_titles(
                    summarise(candidates_df, by="job_title", count="max(count)")
                )
            }
        )

    if not tables.current().paths(TOP_TITLES):
        tables.replace(
            {
                TOP_TITLES: select_top_titles(
                    job_titles_df.selectExpr("job_title", "0L AS count")
                )
            }
        )
    return start_job(
        TOP_TITLES.name,
        related_titles_df.groupBy("job_title").count(),
        tables,
        update_top_titles,
        interval,
    )
