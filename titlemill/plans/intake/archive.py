"""Archive landed files of any type and size, byte for byte, in a compressed table."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from titlemill.functions.times import utc_date
from titlemill.operators.constraints import enforce_constraints
from titlemill.operators.grouping import summarise
from titlemill.operators.tasks import ship_package
from titlemill.sources.datasets import DROPPED_FILES
from titlemill.sources.drops import IS_TOP_LEVEL_FILE
from titlemill.sources.landing import ManagedLandingFolder, resolve_arrow_filesystem
from titlemill.sources.large_csv import CHUNK_TEXT_EXPR
from titlemill.storage import files
from titlemill.storage.tables import Change, Snapshot, Table, TableSet

IS_ARCHIVABLE = f"{IS_TOP_LEVEL_FILE} AND file_text IS NOT NULL"

_FILE_COLUMNS = {
    name: dtype for name, dtype in DROPPED_FILES.columns.items() if name != "file_text"
}
# Each file is stored as chunks ordered by their ``start`` offset. Many small files are packed into one
# compressed Parquet file instead of being zipped individually.
ARCHIVED_CHUNKS = Table(
    "archived_chunks",
    {
        **_FILE_COLUMNS,
        "file_bytes": "bigint",
        "start": "bigint",
        "is_whole": "boolean",
        "content": "binary",
        "md5": "string",
    },
    compression="zstd",
)


def as_chunks(drops: DataFrame) -> DataFrame:
    """Convert each readable top-level file in ``drops`` to a single chunk."""
    chunk_exprs = (
        "0L AS start",
        "binary(file_text) AS content",
        "octet_length(file_text) AS file_bytes",
    )
    return drops.filter(IS_ARCHIVABLE).selectExpr(*_FILE_COLUMNS, *chunk_exprs)


def add_to_archive(chunks: DataFrame, txn: Change) -> None:
    """Append files not yet in the archive, then read them back to verify their checksums and sizes."""
    new_chunks = txn.not_in(ARCHIVED_CHUNKS, chunks, "drop_id")
    with_checksums = new_chunks.selectExpr(
        "*", "length(content) = file_bytes AS is_whole", "md5(content) AS md5"
    )
    txn.write(append={ARCHIVED_CHUNKS: with_checksums})
    verified_bytes_expr = "sum(IF(md5(content) = md5, length(content), 0))"
    verified_sizes = summarise(
        txn.written(ARCHIVED_CHUNKS),
        by=["drop_id", "file_bytes"],
        bytes=verified_bytes_expr,
    )
    enforce_constraints(
        {
            "archived file is complete": verified_sizes.filter(
                "bytes != file_bytes"
            ).selectExpr("1L AS violations")
        }
    )


def archive_and_clear(folder: ManagedLandingFolder, archive: TableSet) -> None:
    """Archive the folder's files, then remove from the folder those present in the published archive.

    If interrupted between the two steps, the files are already archived and a rerun only removes them.
    """
    txn = archive.begin()
    add_to_archive(as_chunks(folder.drops()), txn)
    folder.clear(list_archived_files(txn.publish()))


def list_archived_files(archive: Snapshot) -> DataFrame:
    """Return the drop metadata of each archived file, without its content."""
    return archive.read(ARCHIVED_CHUNKS).filter("start = 0").select(*_FILE_COLUMNS)


def build_archive_manifest(archive: TableSet) -> DataFrame:
    """Return one row per archived file, with the MD5 checksum of its restored content."""
    snapshot = archive.current()
    chunks = snapshot.read(ARCHIVED_CHUNKS)
    columns = ("drop_id", "file_path", f"{utc_date('landed_at')} AS landed_day")
    digests = _partition_and_sort_chunks(chunks.filter("NOT is_whole")).mapInArrow(
        _compute_digests, "drop_id bigint, text_md5 string"
    )
    multi_chunk = (
        list_archived_files(snapshot)
        .join(digests, "drop_id")
        .selectExpr(*columns, "text_md5")
    )
    return (
        chunks.filter("is_whole")
        .selectExpr(*columns, "md5(content) AS text_md5")
        .union(multi_chunk)
    )


def restore_drops(archive: TableSet) -> DataFrame:
    """Restore archived files as drops, the input to every intake job. Use ``restore_files`` for files over 2 GiB."""
    chunks = archive.read(ARCHIVED_CHUNKS)
    single_chunk = chunks.filter("is_whole").select(*_FILE_COLUMNS, "content")
    multi_chunk = chunks.filter("NOT is_whole")
    reassembled = summarise(
        multi_chunk,
        by=[*_FILE_COLUMNS],
        content="listagg(content) WITHIN GROUP (ORDER BY start)",
    )
    return single_chunk.union(reassembled).selectExpr(
        *_FILE_COLUMNS, f"{CHUNK_TEXT_EXPR} AS file_text"
    )


def restore_files(archive: TableSet, folder: str, predicate: str = "true") -> int:
    """Restore files matching ``predicate`` to ``<drop_id>/<name>`` in a new folder and return the file count."""
    if files.exists(archive.spark, folder):
        raise FileExistsError(folder)
    write_partition = partial(_write_files, files.qualify_path(archive.spark, folder))
    return (
        _partition_and_sort_chunks(archive.read(ARCHIVED_CHUNKS).filter(predicate))
        .mapInArrow(write_partition, "drop_id bigint")
        .count()
    )


def _partition_and_sort_chunks(chunks: DataFrame) -> DataFrame:
    """Partition chunks by file and sort by offset, since one task must hash or write each file sequentially."""
    ship_package(chunks.sparkSession)
    sorted_chunks = chunks.repartition("drop_id").sortWithinPartitions(
        "drop_id", "start"
    )
    return sorted_chunks.select("drop_id", "file_path", "content")


def _group_chunks_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, str, Iterable[pa.Buffer]]]:
    chunks = (chunk for batch in batches for chunk in zip(*batch.columns))
    for (drop_id, name), file_chunks in groupby(chunks, key=lambda chunk: chunk[:2]):
        yield drop_id.as_py(), name.as_py(), (
            content.as_buffer() for *_, content in file_chunks
        )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for drop_id, _, contents in _group_chunks_by_file(batches):
        digest = hashlib.md5(usedforsecurity=False)
        for content in contents:
            digest.update(content)
        yield pa.record_batch({"drop_id": [drop_id], "text_md5": [digest.hexdigest()]})


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_arrow_filesystem(folder)
    for drop_id, name, contents in _group_chunks_by_file(batches):
        fs.create_dir(f"{root}/{drop_id}")
        with fs.open_output_stream(
            f"{root}/{drop_id}/{name}", compression=None
        ) as file:
            for content in contents:
                file.write(content)
        yield pa.record_batch({"drop_id": [drop_id]})
