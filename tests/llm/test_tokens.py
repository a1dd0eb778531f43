"""Tests that token files and packed sequences contain exactly the ids produced by tokenizing each full text."""

import random
import struct
from itertools import accumulate, chain

import pyarrow as pa
import pyarrow.orc
import pytest
from tokenizers import Tokenizer, normalizers

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows, settings
from titlemill.llm.packing import pack_by_powers_of_two
from titlemill.llm.token_files import read_token_files, write_token_files
from titlemill.llm.tokens import CachingTokenizer, tokenizer_path

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_token_ids(
    tokenizer_name: str, records: list[tuple], eos_id: int
) -> list[tuple]:
    """Return a (document id, token ids) pair for each document, with the EOS token appended."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        (
            row[0],
            [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, eos_id],
        )
        for row in records
    ]


def nulls_last(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL, "with a prefix"])
def test_caching_tokenizer_matches_reference_with_small_cache(tmp_path, name):
    path = tokenizer_path(name)
    if name == "with a prefix":
        prefix_tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_LEVEL))
        prefix_tokenizer.normalizer = normalizers.Prepend("_")
        prefix_tokenizer.save(path := str(tmp_path / "altered.json"))
    fragments = [
        *"ab Zs  \n\n\t\r.,.'é1Σ😀中",
        *"\u0301\u00a0\u0085\u2003\u3000\x1c\x00。",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(6)
    reference_tokenizer = Tokenizer.from_file(path)
    caching_tokenizer = CachingTokenizer(path, cache_bytes=4000)
    for batch_size in (0, 1, 400, 400, 400):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40)))
            for _ in range(batch_size)
        ]
        expected = [
            encoding.ids
            for encoding in reference_tokenizer.encode_batch(
                texts, add_special_tokens=False
            )
        ]
        assert (
            caching_tokenizer.encode(pa.array(["skipped", *texts])[1:]).to_pylist()
            == expected
        )


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path):
    records = [
        *EDGE_CASE_ROWS,
        *((1000 - n, generate_text(n, n), None) for n in range(150)),
    ]
    with settings(spark, NO_COALESCE_CONF):
        docs = with_conflicting_columns(documents(spark, records), "ids", "shard")
        write_token_files(docs, str(tmp_path), tokenizer_path(BYTE_LEVEL), 0)
    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert rows([(row.doc_id, row.ids) for row in stored]) == rows(
        reference_token_ids(BYTE_LEVEL, records, 0)
    )
    assert [row.doc_id for row in stored] == sorted(
        (row[0] for row in records), key=nulls_last
    )
    assert [row.start + row.n_tokens for row in stored] == list(
        accumulate(len(row.ids) for row in stored)
    )

    shards = [
        pyarrow.orc.read_table(path)
        for path in sorted(tmp_path.glob("documents/*.orc"))
    ]
    assert len(shards) > 4 and pa.concat_tables(shards)["ids"].to_pylist() == [
        row.ids for row in stored
    ]


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(spark, tmp_path):
    docs = spark.range(0, 24_000, 2, 1).selectExpr(
        "id AS doc_id", "concat('text ', sha2(string(id), 256)) AS text"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        write_token_files(
            docs, str(tmp_path), tokenizer_path(BYTE_LEVEL), 0, stripe_bytes=2**16
        )
    (path,) = tmp_path.glob("documents/*.orc")
    orc_file = pyarrow.orc.ORCFile(path)
    assert orc_file.nstripes > 3 and orc_file.row_index_stride == 1000

    def count_scanned_rows(predicate: str) -> int:
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            filtered_df = read_token_files(spark, str(tmp_path)).filter(predicate)
            filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows("doc_id = 9000") <= 1000
    # This odd id is absent but within a row group's min/max range, so only the Bloom filter can skip the group.
    assert count_scanned_rows("doc_id = 9001") == 0
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": path.stat().st_size // 4}
    ):
        partition_ids = read_token_files(spark, str(tmp_path)).selectExpr(
            "spark_partition_id()"
        )
        assert len(rows(partition_ids)) > 2 and rows(partition_ids).total() == 12_000


@pytest.mark.parametrize("max_length", [16, 2048])
def test_splits_documents_into_power_of_two_chunks_bucketed_by_length(
    spark, max_length
):
    records = [
        *EDGE_CASE_ROWS,
        *((1000 - n, generate_text(n, n), None) for n in range(150)),
        (10, "a " * (max_length - 1), None),
    ]
    expected = []
    for doc_id, ids in reference_token_ids(WORD_LEVEL, records, 1):
        start = 0
        while start < len(ids):
            length = min(2 ** ((len(ids) - start).bit_length() - 1), max_length)
            expected.append(
                (
                    doc_id,
                    start,
                    length,
                    len(ids),
                    struct.pack(f"<{length}I", *ids[start : start + length]),
                )
            )
            start += length

    with settings(spark, NO_COALESCE_CONF):
        docs = with_conflicting_columns(
            documents(spark, records), "length", "start", "ids"
        )
        chunks = pack_by_powers_of_two(docs, tokenizer_path(WORD_LEVEL), 1, max_length)
    assert rows(chunks.drop("sequence_id")) == rows(expected)
    sorted_chunks = chunks.drop("ids").orderBy("sequence_id").collect()
    assert [chunk.sequence_id for chunk in sorted_chunks] == list(range(len(expected)))
    sort_keys = [(-chunk.length, *nulls_last(chunk.doc_id)) for chunk in sorted_chunks]
    assert sort_keys == sorted(sort_keys)
    assert list(chain(*chunks.filter("doc_id = 10").select("length").collect())) == [
        max_length
    ]


def test_empty_input_produces_empty_token_files_and_no_chunks(spark, tmp_path):
    empty_df = documents(spark, [])
    write_token_files(empty_df, str(tmp_path), tokenizer_path(BYTE_LEVEL), 0)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert pack_by_powers_of_two(empty_df, tokenizer_path(WORD_LEVEL), 1).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        pack_by_powers_of_two(empty_df, tokenizer_path(WORD_LEVEL), 1, max_length=1000)
