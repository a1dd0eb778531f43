"""Integration tests for the corpus queries and pipeline on full tables."""

import re
import struct
import zlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_mixing import assert_meets_targets
from tests.llm.test_pseudonyms import passes_luhn
from tests.llm.test_quality import METRIC_COLUMNS, reference_base_metrics
from tests.llm.test_tokens import BYTE_LEVEL, WORD_LEVEL, reference_token_ids
from tests.support import assert_tables_equal, rows, run_sql
from titlemill.llm import queries
from titlemill.llm.pseudonyms import pseudonymise
from titlemill.sql_specs import spec_sql
from titlemill.storage.workspace import materialise


@pytest.fixture(scope="module")
def supplied(data_dirs):
    return data_dirs["supplied"]


@pytest.fixture(scope="module")
def texts(supplied):
    table = pq.read_table(f"{supplied}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def checksum(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def create_documents_table(spark, records: list[tuple]):
    docs = documents(spark, records)
    return docs.selectExpr(
        "doc_id",
        "text",
        "IF(doc_id > 3, 'en', NULL) AS lang",
        "source",
        "doc_id AS n_chars",
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.documents_without_cross_site_lines,
        queries.similar_documents,
        queries.similar_embeddings,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_sql_spec(spark, supplied, query):
    assert_tables_equal(
        query(spark, supplied).toArrow(), run_sql(spec_sql(query), supplied)
    )


def test_pseudonymisation_skips_only_invalid_card_numbers_and_is_reversible(
    spark, supplied, texts
):
    pii_pattern = re.compile(
        r"\b\d{16}\b|[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+|[0-9a-f]{40}"
    )
    result = queries.pseudonymised_documents(spark, supplied)
    changed = {
        row.doc_id: row.text
        for row in result.collect()
        if row.text != texts[row.doc_id]
    }
    assert changed and all(pii_pattern.search(texts[doc_id]) for doc_id in changed)
    unchanged_values = [
        value
        for n, text in texts.items()
        for value in pii_pattern.findall(text)
        if value in changed.get(n, text)
    ]
    card_numbers = re.findall(r"\b\d{16}\b", " ".join(texts.values()))
    assert unchanged_values == [
        number for number in card_numbers if not passes_luhn(number)
    ]
    assert (
        dict(
            pseudonymise(result, queries.DEMO_SECRET, inverse=True)
            .select("doc_id", "text")
            .collect()
        )
        == texts
    )


def test_detects_document_licenses(spark, supplied, texts):
    license_phrases = {
        "All-rights-reserved": "all rights reserved",
        "Apache-2.0": "the apache license version 2 0",
        "CC-BY-NC-4.0": "cc by nc 4 0",
        "GPL-3.0": "gnu general public license version 3",
        "MIT": "under the mit license",
    }
    normalised = {
        doc_id: " ".join(re.findall("[a-z0-9]+", text.lower()))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, [name for name, phrase in license_phrases.items() if phrase in text])
        for doc_id, text in normalised.items()
    ]
    assert rows(
        queries.document_licenses(spark, supplied).drop("license_matches")
    ) == rows(expected)


def test_token_index_has_offset_and_checksum_for_every_document(spark, supplied, texts):
    all_ids = reference_token_ids(BYTE_LEVEL, list(texts.items()), 0)
    starts = accumulate((len(ids) for _, ids in all_ids), initial=0)
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(all_ids, starts)
    ]
    assert rows(queries.token_file_index(spark, supplied)) == rows(expected)


def test_packed_chunks_cover_every_document(spark, supplied, texts):
    all_ids = dict(reference_token_ids(WORD_LEVEL, list(texts.items()), 1))
    tokens_covered = Counter()
    chunks = queries.packed_sequences(spark, supplied).collect()
    for doc_id, start, length, crc, doc_tokens, _, offset in sorted(chunks):
        ids = all_ids[doc_id]
        assert (start, crc, doc_tokens, offset) == (
            tokens_covered[doc_id],
            checksum(ids[start : start + length]),
            len(ids),
            0,
        )
        tokens_covered[doc_id] += length
    assert tokens_covered == {doc_id: len(ids) for doc_id, ids in all_ids.items()}


def test_pages_without_matching_rule_are_blocked_only_for_spam_hosts(spark, data_dirs):
    verdicts = queries.page_verdicts(spark, data_dirs["supplied"]).collect()
    assert {row.rule for row in verdicts} == {
        None,
        *(rule.host + rule.path for rule in queries.URL_RULES),
    }
    assert {("-" in row.host, row.verdict) for row in verdicts if not row.rule} == {
        (True, "block"),
        (False, "allow"),
    }


def test_quality_filter_agrees_with_labels(spark, supplied, texts):
    result = queries.document_quality(spark, supplied)
    assert rows(result.select("doc_id", *METRIC_COLUMNS)) == rows(
        [(n, *reference_base_metrics(text)) for n, text in texts.items()]
    )
    labelled_df = result.filter("n_words >= 50").join(
        spark.read.parquet(f"{supplied}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_source_mix_meets_targets(spark, supplied, texts):
    assert_meets_targets(queries.source_mix(spark, supplied).collect(), texts)


def test_pipeline_applies_every_stage_before_packing(spark, tmp_path):
    clean_texts = {n: generate_text(n, 100 * (1 + n % 3)) for n in range(12)}
    records = [
        (n, f"Menu | News | Shop\n{text}\nFollow us today.", f"site {n:02d}")
        for n, text in clean_texts.items()
    ]
    records += [
        (20, generate_text(2, 299), "site 00"),
        (21, "too short.", "site 01"),
        (22, "BUY!! " * 80, "site 02"),
    ]
    create_documents_table(spark, records).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    # Each site's clean text length is proportional to its weight, so source mixing samples each exactly once.
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    all_ids = dict(reference_token_ids(WORD_LEVEL, list(clean_texts.items()), 1))
    assert sum(chunk.length for chunk in chunks) == sum(map(len, all_ids.values()))
    assert all(
        c.ids_crc32 == checksum(all_ids[c.doc_id][c.start : c.start + c.length])
        for c in chunks
    )


@pytest.mark.parametrize("content", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_stages_handle_edge_cases_and_preserve_document_schema(spark, content):
    docs = create_documents_table(spark, content)
    input_df = materialise(
        with_conflicting_columns(docs, "kept", "size", "taken", "identity", "length")
    )
    results = {
        name: stage(spark, input_df, "") for name, stage in corpus_pipeline.STAGES
    }
    assert results.pop("packing").filter("start = 0").count() == len(content)
    assert all(result.dtypes == docs.dtypes for result in results.values())
    id_counts = {
        name: Counter(row.doc_id for row in result.collect())
        for name, result in results.items()
    }
    assert id_counts["quality_rules"] == Counter(
        [None, 4, 5, 5, 6, 6, 2**62] if content else []
    )
    assert id_counts["line_dedup"] == Counter(row[0] for row in content)
    assert id_counts["near_duplicates"] == Counter(row[0] for row in set(content))
    assert not {1, 2, 3} & id_counts["source_mixing"].keys() and id_counts[
        "source_mixing"
    ][4] == (3 if content else 0)
