"""Vocabulary helpers. The vocabulary size is capped, so model size does not grow with the data."""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame

from titlemill.functions.quoting import sql_text


def build_vocabulary(
    df: DataFrame, size: int, predicate: str = "true"
) -> dict[str, int]:
    """Return the counts of the most frequent elements of ``words`` that satisfy a SQL predicate on ``word``.

    Ties are broken by word, so the vocabulary is deterministic.
    """
    tokens = df.selectExpr("explode_outer(words) AS word").filter(
        f"word IS NOT NULL AND {predicate}"
    )
    return dict(
        tokens.groupBy("word")
        .count()
        .orderBy(["count", "word"], ascending=[False, True])
        .take(size)
    )


def is_in_vocabulary(word: str, vocabulary: list[str]) -> str:
    """Return a SQL predicate that checks whether ``word`` is in the vocabulary."""
    return f"({word} IN ({', '.join(map(sql_text, vocabulary))}))"


def build_count_vectorizer(vocabulary: list[str]) -> CountVectorizerModel:
    """Build the pipeline stage that encodes ``words`` as the term frequency vector ``word_counts``."""
    return CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="words", outputCol="word_counts"
    )
