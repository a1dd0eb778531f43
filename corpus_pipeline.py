"""Pipeline that cleans, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last return the ``documents`` schema with ``n_chars`` recomputed; extra columns are dropped regardless of
their names. Every stage processes text without truncation, returns empty output for empty input, and allows
nulls in columns other than ``text``. Unless noted otherwise, duplicate rows are treated as separate documents.
"""

from pyspark.sql import DataFrame, SparkSession

from titlemill.llm.columns import has_word
from titlemill.llm.jaccard_join import drop_near_duplicates
from titlemill.llm.line_dedup import remove_cross_site_lines
from titlemill.llm.mixing import assign_cyclic_weights, mix_sources, expand_mix
from titlemill.llm.quality import apply_quality_rules
from titlemill.llm.queries import SOURCE_WEIGHTS, build_packing_index
from titlemill.llm.tables import read_documents
from titlemill.storage.workspace import (
    delete_materialised,
    materialise,
    only_result_kept,
)


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules, including those with null text."""
    return _to_documents_schema(apply_quality_rules(docs).filter("kept"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more sources and drop documents this leaves blank. Null texts are kept."""
    return _to_documents_schema(
        remove_cross_site_lines(docs).filter(
            f"n_lines_removed = 0 OR {has_word('text')}"
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at Jaccard similarity 0.8 over five-word shingles, keeping the lowest id in each cluster.

    Exact duplicate rows collapse to one. Null ids sort last, and ties are broken by text hash.
    Null and empty texts never match other documents and are kept.
    """
    return _to_documents_schema(drop_near_duplicates(docs, words=5, threshold=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights.

    Copies keep the original id. Documents with no words are dropped.
    """
    return _to_documents_schema(
        expand_mix(mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of up to 2048 tokens. Null text yields only the EOS token."""
    return build_packing_index(docs)


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising intermediate results as Parquet."""
    return _run_stages(read_documents(spark, sf_dir), sf_dir)


@only_result_kept
def _run_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *intermediate_stages, (_, final_stage) = STAGES
    for stage_index, (name, stage) in enumerate(intermediate_stages):
        previous_df = docs
        docs = materialise(stage(docs.sparkSession, docs, sf_dir), name)
        if stage_index:
            delete_materialised(previous_df)
    return final_stage(docs.sparkSession, docs, sf_dir)


def _to_documents_schema(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "doc_id", "text", "lang", "source", "bigint(length(text)) AS n_chars"
    )
