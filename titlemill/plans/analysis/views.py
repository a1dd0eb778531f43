"""The warehouse's three persistent views.

They reference the warehouse's catalog tables, so they reflect each load as soon as it is published.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from titlemill.functions.numbers import rounded_mean
from titlemill.functions.quoting import sql_name, sql_text
from titlemill.plans.warehouse.model import Warehouse

TOP_RELATED_TITLES = "top_related_titles"
TITLE_PDL_COUNT = "title_pdl_count"
MANAGER_TITLES = "manager_titles"
VIEWS = (TOP_RELATED_TITLES, TITLE_PDL_COUNT, MANAGER_TITLES)

MANAGER = "manager"
TOP = 10

# Pre-aggregate child rows to one row per title, so titles with many children do not skew the join.
_MOST_RELATED_SQL = """
    SELECT job_title, coalesce(children, 0) AS count
    FROM {namespace}.job_titles
    LEFT JOIN (
        SELECT job_title, count(*) AS children FROM {namespace}.related_titles GROUP BY job_title
    ) USING (job_title)
    ORDER BY count DESC, job_title
    LIMIT {top}
"""
_AVG_COUNT_SQL = f"""
    SELECT {rounded_mean("pdl_count")} AS avg_pdl_count
    FROM {{namespace}}.related_titles
    JOIN {{namespace}}.job_titles USING (job_title)
    WHERE related_title = {{related_title}}
    HAVING count(*) > 0
"""
# Despite its name, title_pdl_count has always returned the same rows as top_related_titles, and its
# consumers rely on that. To rank by profile count, use ``reports.rank_titles_by_count``.
_VIEW_DEFINITIONS = {
    TOP_RELATED_TITLES: _MOST_RELATED_SQL,
    TITLE_PDL_COUNT: _MOST_RELATED_SQL,
    MANAGER_TITLES: _AVG_COUNT_SQL,
}


def create_views(
    warehouse: Warehouse,
    names: Sequence[str] = VIEWS,
    related_title: str = MANAGER,
    top_n: int = TOP,
) -> None:
    """Create or replace views in the warehouse's namespace.

    ``top_related_titles`` and ``title_pdl_count`` return the ``top_n`` titles with the most child rows.
    ``manager_titles`` returns the mean profile count of the titles that list ``related_title``.
    """
    if not warehouse.namespace:
        raise ValueError("Views need a warehouse that has a namespace.")
    warehouse.show()
    for name in names:
        definition = _VIEW_DEFINITIONS[name].format(
            namespace=sql_name(warehouse.namespace),
            related_title=sql_text(related_title),
            top=int(top_n),
        )
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {sql_name(warehouse.namespace, name)} AS {definition}"
        )


def read_view(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a warehouse view by name."""
    return warehouse.spark.table(sql_name(warehouse.namespace, name))


def read_views(warehouse: Warehouse) -> DataFrame:
    """Union all three views into one DataFrame of ``view_name``, ``job_title`` and ``value``."""
    namespace = sql_name(warehouse.namespace)
    return warehouse.spark.sql(f"""
        SELECT '{TOP_RELATED_TITLES}' AS view_name, job_title, count AS value
        FROM {namespace}.{TOP_RELATED_TITLES}
        UNION ALL SELECT '{TITLE_PDL_COUNT}', job_title, count FROM {namespace}.{TITLE_PDL_COUNT}
        UNION ALL SELECT '{MANAGER_TITLES}', NULL, avg_pdl_count FROM {namespace}.{MANAGER_TITLES}
        """)
