"""SCD Type 2 history of each title's profile count across loads."""

from pyspark.sql import DataFrame

from titlemill.operators.grouping import summarise
from titlemill.operators.skew import with_order_block
from titlemill.storage.tables import Table, TableSet

COUNT_HISTORY = Table(
    "count_history",
    {
        "title": "string",
        "from_load_id": "bigint",
        "to_load_id": "bigint",
        "pdl_count": "int",
        "loads": "bigint",
    },
)

_LOAD_ORDER_WINDOW = "OVER (PARTITION BY title, block ORDER BY from_load_id)"


def build_count_history(staged: DataFrame, blocks: int | None = None) -> DataFrame:
    """Return one row per title and run of loads with the same count; the current run is open-ended.

    A title present in every load would skew a window partitioned by title alone. Runs are therefore
    computed within blocks of loads first. Only each block's first and last runs, which may continue
    into adjacent blocks, are then merged across the whole title.
    """
    load_periods = with_order_block(
        staged.filter("pdl_count IS NOT NULL"), "load_id", blocks
    ).selectExpr(
        "title",
        "block",
        "pdl_count",
        "load_id AS from_load_id",
        "bigint(NULL) AS to_load_id",
        "1L AS loads",
    )
    block_periods = _merge_adjacent_periods(load_periods).selectExpr(
        "* EXCEPT (block, run)",
        "IF(run = 1 OR to_load_id IS NULL, NULL, block) AS block",
    )
    return COUNT_HISTORY.conform(_merge_adjacent_periods(block_periods))


def write_count_history(staged: DataFrame, tables: TableSet) -> DataFrame:
    """Overwrite the history table with the output of ``build_count_history`` and return it."""
    return tables.replace({COUNT_HISTORY: build_count_history(staged)}).read(
        COUNT_HISTORY
    )


def _merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    """Merge open periods with consecutive periods of the same count, per title and block."""
    with_prev_count = periods.selectExpr(
        "*",
        f"lag(IF(to_load_id IS NULL, pdl_count, NULL)) {_LOAD_ORDER_WINDOW} AS open_count",
    )
    runs = summarise(
        with_prev_count.selectExpr(
            "*",
            f"count_if(open_count IS DISTINCT FROM pdl_count) {_LOAD_ORDER_WINDOW} AS run",
        ),
        by=["title", "block", "run", "pdl_count"],
        from_load_id="min(from_load_id)",
        closed_at="max(to_load_id)",
        loads="sum(loads)",
    )
    return runs.selectExpr(
        "* EXCEPT (closed_at)",
        f"coalesce(closed_at, lead(from_load_id) {_LOAD_ORDER_WINDOW}) AS to_load_id",
    )
