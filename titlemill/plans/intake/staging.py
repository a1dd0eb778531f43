"""The staging area: one table of merged titles per feed, plus the import log."""

from pyspark.sql import DataFrame

from titlemill.functions.headers import staging_table_name
from titlemill.functions.quoting import sql_name, sql_text
from titlemill.operators.grouping import summarise
from titlemill.storage.catalog import format_columns_ddl
from titlemill.storage.tables import Snapshot, Table, TableSet

_RECEIPT_COLUMNS = {
    "modified_at": "timestamp",
    "size_bytes": "bigint",
    "outcome": "string",
    "records_read": "bigint",
    "titles_staged": "bigint",
    "message": "string",
}
IMPORT_LOG = Table(
    "import_log", {"drop_id": "bigint", "file_path": "string", **_RECEIPT_COLUMNS}
)

# Each staging table is a partition of this table, created on first write. Every regular-sized drop also
# writes a receipt (a metadata row with no title), so the import log needs no second scan of the file contents.
STAGED_ROWS = Table(
    "staged_rows",
    {
        "drop_id": "bigint",
        "file_path": "string",
        "table_name": "string",
        "title": "string",
        "pdl_count": "int",
        "top_related_titles": "array<string>",
        "receipt": f"struct<{format_columns_ddl(_RECEIPT_COLUMNS)}>",
        "feed": "string",
    },
    partition_by=("feed",),
)
# Partition value for receipt rows. Feed keys never contain a hyphen, so it cannot collide with one.
RECEIPTS = "drop-receipts"

# Large deliveries are stored exploded, because one title's array may not fit in a row. Each title has one
# row per related title, plus a row with a null related title that holds its count.
DELIVERY_CELLS = Table(
    "delivery_cells",
    {
        **{
            name: STAGED_ROWS.columns[name]
            for name in ("drop_id", "file_path", "table_name", "title", "pdl_count")
        },
        "related_title": "string",
        "records": "bigint",
        "fault": "struct<rank: int, part: string, message: string>",
        "feed": "string",
    },
    partition_by=("feed",),
)

# Drops whose rows are excluded on read: superseded or withdrawn drops, and malformed large deliveries.
INVALIDATED_DROPS = Table("void_drops", {"drop_id": "bigint"})

_ROW_KEY = ("drop_id", "file_path", "table_name", "title")
_CELL_AGGREGATES = {
    "pdl_count": "max(pdl_count)",
    "top_related_titles": "sort_array(collect_list(related_title))",
}
_LOAD_PROJECTION = ("drop_id AS load_id", "title", "pdl_count", "top_related_titles")

_FEED_VIEW_SQL = """
    CREATE VIEW IF NOT EXISTS {view} AS
    SELECT * FROM (
        SELECT drop_id, file_path, title, pdl_count, top_related_titles
        FROM {namespace}.staged_rows WHERE {in_feed}
        UNION ALL
        SELECT drop_id, file_path, title, {pdl_count}, {top_related_titles}
        FROM {namespace}.delivery_cells WHERE {in_feed}
        GROUP BY drop_id, file_path, title
    ) ANTI JOIN {namespace}.void_drops USING (drop_id)
"""


def feed_key(table_name: str) -> str:
    """Return SQL for a staging table's partition and view name, safe for case-insensitive systems."""
    sanitised = f"left(regexp_replace(lower({table_name}), r'\\W', '_'), 60)"
    with_hash = f"concat({sanitised}, '_', left(md5({table_name}), 8))"
    return f"concat('feed_', IF({sanitised} = {table_name} AND {table_name} != '', {table_name}, {with_hash}))"


# Derives the target table and partition from ``file_path``.
DESTINATION_COLUMNS = (
    f"{staging_table_name('file_path')} AS table_name",
    f"{feed_key('table_name')} AS feed",
)


def feed_predicate(name: str) -> str:
    """Return a SQL predicate that selects one staging table and prunes the partitions of other feeds."""
    return f"feed = {feed_key(sql_text(name))} AND table_name = {sql_text(name)}"


class Staging(TableSet):
    """A directory-backed staging area. Rows and the import log are committed together to stay consistent."""

    shown = (STAGED_ROWS, DELIVERY_CELLS, INVALIDATED_DROPS, IMPORT_LOG)

    def rows(self) -> DataFrame:
        """Return the rows of all staging tables, one per drop and title regardless of file size."""
        return self._in_force(None, spread=False)

    def table(self, name: str) -> DataFrame:
        """Return the rows of one staging table."""
        return self._in_force(name, spread=False)

    def log(self) -> DataFrame:
        """Return the import log, with the outcome of every processed drop."""
        return self.read(IMPORT_LOG)

    def loads(self, table_name: str | None = None) -> DataFrame:
        """Return one or all staging tables in the warehouse jobs' input schema. Each drop is one load."""
        return self._in_force(table_name, spread=False).selectExpr(*_LOAD_PROJECTION)

    def spread_loads(self, table_name: str | None = None) -> DataFrame:
        """Like ``loads``, but related titles may be split across multiple rows with a null count.

        For jobs that aggregate by title anyway: this avoids a shuffle, and no array has to fit in one row.
        """
        return self._in_force(table_name, spread=True).selectExpr(*_LOAD_PROJECTION)

    def void_loads(self) -> DataFrame:
        """Return the rows of invalidated drops in the ``spread_loads`` format."""
        snapshot = self.current()
        return (
            _read_staged_rows(snapshot, None, spread=True)
            .join(snapshot.read(INVALIDATED_DROPS), "drop_id", "left_semi")
            .selectExpr(*_LOAD_PROJECTION)
        )

    def show_feeds(self, log: DataFrame) -> None:
        """Create a ``feed_<name>`` view for each staging table imported in ``log``, if a namespace is set."""
        if not self.namespace:
            return
        namespace = sql_name(self.namespace)
        feeds = (
            log.filter("outcome = 'imported'")
            .selectExpr(*DESTINATION_COLUMNS)
            .distinct()
        )
        existing_views = self.spark.sql(f"SHOW VIEWS IN {namespace}").selectExpr(
            "viewName AS feed"
        )
        for feed, name in feeds.join(
            existing_views, "feed", "left_anti"
        ).toLocalIterator():
            view = sql_name(self.namespace, feed)
            self.spark.sql(
                _FEED_VIEW_SQL.format(
                    view=view,
                    namespace=namespace,
                    in_feed=feed_predicate(name),
                    **_CELL_AGGREGATES,
                )
            )

    def _in_force(self, table_name: str | None, spread: bool) -> DataFrame:
        snapshot = self.current()
        return snapshot.not_in(
            INVALIDATED_DROPS,
            _read_staged_rows(snapshot, table_name, spread),
            "drop_id",
        )


def _read_staged_rows(
    snapshot: Snapshot, table_name: str | None, spread: bool
) -> DataFrame:
    predicate = (
        f"feed != '{RECEIPTS}'" if table_name is None else feed_predicate(table_name)
    )
    rows = (
        snapshot.read(STAGED_ROWS)
        .filter(predicate)
        .select(*_ROW_KEY, *_CELL_AGGREGATES)
    )
    if not snapshot.paths(DELIVERY_CELLS):
        return rows
    cells = snapshot.read(DELIVERY_CELLS).filter(predicate)
    if spread:
        return rows.union(
            cells.selectExpr(
                *_ROW_KEY, "pdl_count", "array_compact(array(related_title))"
            )
        )
    return rows.union(summarise(cells, by=_ROW_KEY, **_CELL_AGGREGATES))
