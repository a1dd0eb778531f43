"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

import logging
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.llm.embedding_dedup import embedding_near_duplicates
from titlemill.llm.jaccard_join import jaccard_join
from titlemill.llm.licenses import scan_licenses
from titlemill.llm.line_dedup import remove_cross_site_lines
from titlemill.llm.mixing import assign_cyclic_weights, mix_sources
from titlemill.llm.packing import pack_by_powers_of_two
from titlemill.llm.pseudonyms import pseudonymise
from titlemill.llm.quality import apply_quality_rules
from titlemill.llm.tables import read_corpus_table, read_documents
from titlemill.llm.token_files import read_token_files, write_token_files
from titlemill.llm.tokens import tokenizer_path
from titlemill.llm.url_filter import UrlRule, filter_urls
from titlemill.storage.workspace import generate_temp_path

SECRET_CONF_KEY = "spark.titlemill.pseudonyms.secret"
# For demos only: anyone can reverse pseudonyms generated with this secret.
DEMO_SECRET = "not a secret"

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
SOURCE_WEIGHTS = (1, 2, 3)

_log = logging.getLogger(__name__)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses in each text with format-preserving pseudonyms."""
    secret = spark.conf.get(SECRET_CONF_KEY, None)
    if not secret:
        _log.warning(
            "%s is not set, so anyone can undo these pseudonyms.", SECRET_CONF_KEY
        )
    return pseudonymise(
        read_documents(spark, data_dir).select("doc_id", "text"), secret or DEMO_SECRET
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document, with the coverage and span of every match."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id", "licenses", "license_matches"
    )


def documents_without_cross_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each text."""
    return remove_cross_site_lines(read_documents(spark, data_dir)).select(
        "doc_id", "text", "n_lines_removed"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 over three-word shingles."""
    components_df = jaccard_join(
        read_documents(spark, data_dir), words=3, threshold=0.9
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "n_links")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to ORC, then read back each document's offset, token count and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = generate_temp_path(spark, "token_files")
    write_token_files(docs, output_dir, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    checksum = F.arrow_udf(_compute_checksums, "long")("ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by host and path rules or by the terms in its URL."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into unpadded sequences of up to 2048 tokens and return each chunk's position and checksum."""
    return build_packing_index(read_corpus_table(spark, data_dir, "documents"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label at a cosine threshold of 0.93 and pick one representative per cluster."""
    return embedding_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and text with non-prose lines removed."""
    quality_df = apply_quality_rules(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return quality_df.selectExpr("* EXCEPT (text)", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document, with source weights cycling through 1, 2 and 3."""
    docs = read_documents(spark, data_dir)
    mix_df = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "draws"
    )


def build_packing_index(docs: DataFrame) -> DataFrame:
    """Pack documents and replace each chunk's token ids with a checksum. A chunk fills its sequence from offset 0."""
    chunks_df = pack_by_powers_of_two(
        docs, tokenizer_path("word_bpe_49k.json"), end_id=1, max_length=2048
    )
    return chunks_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
    )


def _compute_checksums(ids: pa.Array) -> pa.Array:
    values = ids.values.to_numpy().astype("<i4", copy=False)
    return pa.array(
        [
            zlib.crc32(values[start:end])
            for start, end in pairwise(ids.offsets.to_pylist())
        ],
        pa.int64(),
    )
