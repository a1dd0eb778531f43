"""Estimate a title's profile count from its words.

Word effects are multiplicative: ``chief`` makes a title rarer by about the same ratio in every occupation.
The model is therefore a ridge regression of the log count on the title's common words and its length.
Rare words, whose number grows with the data, each explain a share of the residual.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from titlemill.functions.identity import in_hash_sample
from titlemill.functions.quoting import sql_name
from titlemill.functions.text import words
from titlemill.operators.grouping import summarise
from titlemill.operators.skew import join_skewed_aggregate
from titlemill.plans.learning.vocabulary import (
    build_vocabulary,
    is_in_vocabulary,
    build_count_vectorizer,
)
from titlemill.plans.warehouse.loads import get_first_counts

# A fixed vocabulary size lets the regression be solved in a single pass over the titles.
VOCABULARY = 512
RIDGE_PENALTY = 0.001
# Smoothing pseudo-count: a rare word's effect is shrunk as if it also appeared in this many titles with zero effect.
PRIOR_TITLES = 1
HELD_OUT_SIXTEENTHS = 4


@dataclass(frozen=True)
class CountModel:
    """A fitted regression and a table of the ``effect`` of each rare ``word``. Predicts 0 if unfitted."""

    regression: PipelineModel | None = None
    rare_words: DataFrame | None = None

    def estimate(self, titles: DataFrame) -> DataFrame:
        """Add ``estimate``, clamped to the valid count range. Input rows must be distinct and have a ``title``."""
        if self.regression is None:
            return titles.selectExpr("*", "0D AS estimate")
        log_estimate = "max(prediction) + coalesce(sum(effect), 0)"
        return summarise(
            join_skewed_aggregate(
                _predict_and_explode_rare_words(titles, self.regression),
                self.rare_words,
                "word",
                "left",
            ),
            by=[sql_name(name) for name in titles.columns],
            estimate=f"least(expm1(greatest({log_estimate}, 0)), {2**31 - 1})",
        )


def fit_count_model(counted: DataFrame) -> CountModel:
    """Fit the model on rows with a ``title`` and a non-negative ``pdl_count``."""
    training = counted.selectExpr("title", "log1p(pdl_count) AS label")
    vocabulary = list(build_vocabulary(_with_words(training), VOCABULARY))
    if not vocabulary:
        return CountModel()
    ridge = LinearRegression(
        featuresCol="word_counts",
        solver="normal",
        regParam=RIDGE_PENALTY,
        standardization=False,
    )
    regression = Pipeline(stages=[build_count_vectorizer(vocabulary), ridge]).fit(
        _with_words(training)
    )
    effect_expr = f"sum((label - prediction) / greatest(size(rare), 1)) / (count(*) + {PRIOR_TITLES})"
    effects = summarise(
        _predict_and_explode_rare_words(training, regression),
        by="word",
        effect=effect_expr,
    )
    return CountModel(regression, effects.filter("word IS NOT NULL"))


def predict_missing_counts(job_titles: DataFrame, staged: DataFrame) -> DataFrame:
    """Estimate counts for staged titles that never had one (``kind`` is ``missing``).

    A deterministic quarter of the warehouse's titles is excluded from training and also scored (``holdout``).
    These rows include the ``actual`` count, so the model's accuracy can be measured on every run.
    """
    labelled = job_titles.filter("pdl_count >= 0").withColumnRenamed(
        "job_title", "title"
    )
    is_holdout = in_hash_sample("title", HELD_OUT_SIXTEENTHS)
    holdout = labelled.filter(is_holdout).selectExpr(
        "title", "'holdout' AS kind", "pdl_count AS actual"
    )
    missing = (
        get_first_counts(staged)
        .filter("pdl_count IS NULL")
        .join(job_titles, "job_title", "left_anti")
    )
    to_score = holdout.union(missing.selectExpr("job_title", "'missing'", "pdl_count"))
    return fit_count_model(labelled.filter(f"NOT {is_holdout}")).estimate(to_score)


def _predict_and_explode_rare_words(
    titles: DataFrame, regression: PipelineModel
) -> DataFrame:
    """Add ``prediction`` and explode to one row per out-of-vocabulary ``word`` (null if the title has none)."""
    rare_words_expr = f"filter(words, word -> NOT {is_in_vocabulary('word', regression.stages[0].vocabulary)}) AS rare"
    predictions = regression.transform(_with_words(titles)).selectExpr(
        "*", rare_words_expr
    )
    return predictions.selectExpr("*", "explode_outer(rare) AS word")


def _with_words(titles: DataFrame) -> DataFrame:
    """Add ``words``: the title's tokens, plus one token that encodes the word count."""
    words_expr = "array_append(own_words, concat(size(own_words), ' words')) AS words"
    return titles.selectExpr("*", f"{words('title')} AS own_words", words_expr)
