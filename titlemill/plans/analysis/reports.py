"""Reports over the two warehouse tables. Orphan child rows are excluded unless stated otherwise."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemill.functions.numbers import rounded_mean
from titlemill.functions.quoting import sql_text
from titlemill.functions.text import title_key
from titlemill.operators.grouping import summarise
from titlemill.operators.skew import top_n_per_key
from titlemill.plans.analysis.views import MANAGER, TOP
from titlemill.sources.datasets import PAIR

# Maximum ranking size, since the ranking is collected into a single row and broadcast.
MAX_TOP = 10_000


def count_relations(job_titles: DataFrame, related_titles: DataFrame) -> DataFrame:
    """Count each job title's child rows, its distinct related titles, and the titles that list it."""
    pairs = (
        related_titles.groupBy(*PAIR)
        .count()
        .join(job_titles.select("job_title"), "job_title")
    )
    relation_counts = summarise(
        pairs.selectExpr(
            "stack(2, job_title, count, related_title, 0L) AS (job_title, rows)"
        ),
        by="job_title",
        related_rows="sum(rows)",
        distinct_related="count_if(rows > 0)",
        listed_by="count_if(rows = 0)",
    )
    return job_titles.join(relation_counts, "job_title", "left").fillna(
        0, relation_counts.columns[1:]
    )


def mean_count_by_related_title(
    job_titles: DataFrame, related_titles: DataFrame
) -> DataFrame:
    """For each related title, count the rows and titles that list it and average their profile counts."""
    return summarise(
        related_titles.groupBy(*PAIR).count().join(job_titles, "job_title"),
        by="related_title",
        pair_rows="sum(count)",
        titles="count(*)",
        avg_pdl_count=rounded_mean("pdl_count", weight="count"),
    )


def rank_titles_by_count(
    job_titles: DataFrame, related_titles: DataFrame, top_n: int = TOP
) -> DataFrame:
    """Return the top titles by profile count, with their rank (``place``) and child row count.

    The top titles are broadcast, so only their child rows are counted and no child rows are shuffled.
    """
    if top_n > MAX_TOP:
        raise ValueError(f"top must be at most {MAX_TOP}")
    top_titles = job_titles.orderBy(F.desc("pdl_count"), "job_title").limit(top_n)
    children = related_titles.join(F.broadcast(top_titles), "job_title")
    rows = top_titles.selectExpr("*", "0 AS n").union(
        children.selectExpr(*top_titles.columns, "1")
    )
    child_counts = summarise(rows, by=["job_title", "pdl_count"], related_rows="sum(n)")
    ranking = child_counts.selectExpr(
        "sort_array(collect_list(struct(-bigint(pdl_count), *))) AS ranking"
    )
    return ranking.selectExpr("posexplode(ranking) AS (n, title)").selectExpr(
        "n + 1 AS place", "title.job_title", "title.pdl_count", "title.related_rows"
    )


def find_titles_by_related_word(
    job_titles: DataFrame, related_titles: DataFrame, word: str = MANAGER
) -> DataFrame:
    """Return job titles with a related title containing ``word``, flagging those with an exact match."""
    matches = summarise(
        related_titles.filter(f"contains(related_title, {sql_text(word)})"),
        by="job_title",
        matches="count(DISTINCT related_title)",
        lists_exact=f"bool_or(related_title = {sql_text(word)})",
    )
    return job_titles.join(matches, "job_title")


def find_unknown_related(job_titles: DataFrame, related_titles: DataFrame) -> DataFrame:
    """Return related titles missing from ``job_titles``, with any job title they match after cleaning.

    ``listed_by`` counts the titles that list each one, including those without a parent row.
    """
    known = job_titles.select("job_title")
    related_counts = summarise(
        related_titles, by="related_title", listed_by="count(DISTINCT job_title)"
    )
    unmatched = related_counts.join(
        known.toDF("related_title"), "related_title", "left_anti"
    )
    with_join_key = unmatched.selectExpr("*", f"{title_key('related_title')} AS key")
    return with_join_key.join(
        known.toDF("clean_match"), F.expr("key = clean_match"), "left"
    ).drop("key")


def rank_related_per_title(
    job_titles: DataFrame, related_titles: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each job title's top related job titles by profile count, excluding self-references."""
    pairs = related_titles.filter("job_title != related_title").select(*PAIR).distinct()
    with_counts = pairs.join(
        job_titles.toDF("related_title", "related_pdl_count"), "related_title"
    )
    top_related = top_n_per_key(
        with_counts, "job_title", "related_pdl_count DESC, related_title", top_n
    )
    return top_related.join(job_titles, "job_title").select(
        "job_title", "place", "related_title", "related_pdl_count"
    )
