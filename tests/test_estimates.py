"""Tests that compare sketch estimates with exact results and evaluate models on holdout data."""

import hashlib
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.ml import PipelineModel

from tests.support import create_df, rows, run_sql
from titlemill.plans.cleaning import queries as cleaning
from titlemill.plans.learning import categories, counts
from titlemill.plans.learning import queries as learning
from titlemill.plans.network import queries as network
from titlemill.sources.datasets import JOB_TITLES, RELATED_TITLES, STAGED_TITLES
from titlemill.sql_specs import load_sql_fragment, spec_sql

parametrize_datasets = pytest.mark.parametrize(
    "dataset", ["supplied", "awkward", "empty"]
)


def query_exact_rows(
    data_dir: str, query: str, fragment_name: str | None = None
) -> list[tuple]:
    sql = f"WITH {load_sql_fragment(fragment_name)} {query}" if fragment_name else query
    return list(rows(run_sql(sql, data_dir)).elements())


def first_md5_digit(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()[0]


@parametrize_datasets
def test_distinct_estimates_are_within_five_percent(spark, data_dirs, dataset):
    query = """
        SELECT make_timestamp(epoch_us(landed_at))::date AS day, count(*), count(DISTINCT title),
            coalesce(len(list_distinct(flatten(list(related)))), 0)
        FROM received GROUP BY ROLLUP (day)
    """
    exact_counts = {
        day: metrics
        for day, *metrics in query_exact_rows(data_dirs[dataset], query, "lines")
    }
    result = cleaning.approx_distinct_titles(spark, data_dirs[dataset]).collect()
    assert Counter(row.day for row in result) == Counter(list(exact_counts))
    for day, n_received, *estimates in result:
        assert n_received == exact_counts[day][0]
        assert estimates == pytest.approx(exact_counts[day][1:], rel=0.05, abs=2)


@parametrize_datasets
def test_quantile_rank_error_is_within_tolerance(spark, data_dirs, dataset):
    values = sorted(
        n
        for (n,) in query_exact_rows(
            data_dirs[dataset], "SELECT pdl_count FROM lines", "lines"
        )
        if n is not None
    )
    result = sorted(
        cleaning.approx_count_quantiles(spark, data_dirs[dataset]).collect()
    )
    assert [row.pct for row in result] == ([1, 25, 50, 75, 90, 99] if values else [])
    for percentile, n, value in result:
        assert n == len(values) and value in values
        assert bisect_left(values, value) <= (percentile / 100 + 0.001) * n + 1
        assert bisect_right(values, value) >= (percentile / 100 - 0.001) * n - 1


@parametrize_datasets
def test_reports_frequent_titles_and_excludes_rare_titles(spark, data_dirs, dataset):
    exact_counts = Counter(
        title
        for (title,) in query_exact_rows(
            data_dirs[dataset], "SELECT unnest(related) FROM received", "lines"
        )
    )
    total = exact_counts.total()
    result = cleaning.approx_frequent_related(spark, data_dirs[dataset]).collect()
    assert {title for title, n in exact_counts.items() if n >= 0.002 * total} <= {
        row.related_title for row in result
    }
    for title, mentions, total_mentions in result:
        assert total_mentions == total
        assert (
            exact_counts[title] >= 0.001 * total >= abs(mentions - exact_counts[title])
        )


@parametrize_datasets
def test_communities_have_high_modularity_and_stay_within_families(
    spark, data_dirs, dataset
):
    families = {
        row[0]: row[1]
        for row in query_exact_rows(
            data_dirs[dataset], spec_sql(network.title_families)
        )
    }
    result = network.title_communities(spark, data_dirs[dataset]).collect()
    communities = {row.job_title: row.community for row in result}
    sizes = Counter(communities.values())
    assert sorted(row.job_title for row in result) == sorted(families)
    for title, label, size in result:
        assert (
            label <= title
            and communities[label] == label
            and size == sizes[label]
            and families[label] == families[title]
        )

    if len(result) >= 1000:
        undirected_edges_sql = (
            "SELECT DISTINCT least(source, target), greatest(source, target) FROM links"
        )
        edges = query_exact_rows(data_dirs[dataset], undirected_edges_sql, "network")
        degree_sums = Counter(communities[node] for edge in edges for node in edge)
        internal_edge_fraction = fmean(
            communities[a] == communities[b] for a, b in edges
        )
        modularity = internal_edge_fraction - sum(
            (n / degree_sums.total()) ** 2 for n in degree_sums.values()
        )
        assert modularity >= 0.6


@parametrize_datasets
def test_count_model_beats_mean_baseline_on_holdout_titles(spark, data_dirs, dataset):
    known_counts = dict(query_exact_rows(data_dirs[dataset], "FROM job_titles"))
    titles_without_counts = query_exact_rows(
        data_dirs[dataset],
        "SELECT title FROM staged_titles GROUP BY title HAVING count(pdl_count) = 0",
    )
    valid_counts = {title: n for title, n in known_counts.items() if n >= 0}
    holdout = [
        (title, "holdout", n)
        for title, n in valid_counts.items()
        if first_md5_digit(title) in "0123"
    ]
    missing = [
        (title, "missing", None)
        for (title,) in titles_without_counts
        if title not in known_counts
    ]
    result = learning.estimate_missing_counts(spark, data_dirs[dataset]).collect()
    assert rows([row[:3] for row in result]) == rows(holdout + missing)
    assert all(0 <= row.estimate < math.inf for row in result)

    train_labels = [
        math.log1p(n)
        for title, n in valid_counts.items()
        if first_md5_digit(title) not in "0123"
    ]
    if len(train_labels) >= 1000:
        holdout_predictions = [row for row in result if row.kind == "holdout"]
        holdout_labels = [math.log1p(row.actual) for row in holdout_predictions]
        error = math.dist(
            holdout_labels, [math.log1p(row.estimate) for row in holdout_predictions]
        )
        assert error <= 0.85 * math.dist(
            holdout_labels, [fmean(train_labels)] * len(holdout_labels)
        )


def test_holdout_counts_do_not_leak_into_training(spark):
    titles = [
        f"{seniority} {occupation}"
        for seniority in ("chief", "junior", "lead", "senior")
        for occupation in "abcdef"
    ]

    def predict_counts(holdout_count: int):
        records = [
            (title, holdout_count if first_md5_digit(title) in "0123" else len(title))
            for title in titles
        ]
        result = counts.predict_missing_counts(
            create_df(spark, JOB_TITLES, records), STAGED_TITLES.empty(spark)
        )
        return dict(result.select("title", "estimate").collect())

    baseline = predict_counts(0)
    assert baseline and baseline == pytest.approx(predict_counts(10**6))


@pytest.mark.parametrize(
    "given", [[("a", 5)], [("a", 5), ("b c", 5)], [("", 0), ("!", 0)]]
)
def test_count_model_fits_minimal_training_data(spark, given):
    titles_df = spark.createDataFrame(given, "title string, pdl_count int")
    for row in counts.fit_count_model(titles_df).estimate(titles_df).collect():
        assert row.estimate == pytest.approx(row.pdl_count, abs=1e-6)


@parametrize_datasets
def test_recommendations_recall_at_least_half_of_holdout_links(
    spark, data_dirs, dataset
):
    nodes = {
        title
        for title, _ in query_exact_rows(data_dirs[dataset], "FROM nodes", "network")
    }
    links = set(query_exact_rows(data_dirs[dataset], "FROM links", "network"))
    holdout_links = {link for link in links if first_md5_digit("|".join(link)) in "01"}
    train_sources = {source for source, _ in links - holdout_links}
    result = learning.predict_related_titles(spark, data_dirs[dataset]).collect()

    ranks_by_title = defaultdict(dict)
    for title, rank, suggested, is_hidden in result:
        assert title in train_sources and suggested in nodes and suggested != title
        assert (
            is_hidden
            == ((title, suggested) in holdout_links)
            == ((title, suggested) in links)
        )
        ranks_by_title[title][suggested] = rank
    assert sum(map(len, ranks_by_title.values())) == len(result)
    assert all(
        sorted(ranks.values()) == list(range(1, 11))[: len(ranks)]
        for ranks in ranks_by_title.values()
    )
    if len(nodes) >= 1000:
        assert sum(row.is_hidden for row in result) >= 0.5 * sum(
            source in train_sources for source, _ in holdout_links
        )


@parametrize_datasets
def test_assigns_one_valid_category_per_title(spark, data_dirs, dataset):
    result = learning.cluster_titles(spark, data_dirs[dataset]).collect()
    assert rows([row[:1] for row in result]) == rows(
        query_exact_rows(data_dirs[dataset], "SELECT job_title FROM job_titles")
    )
    assert all(
        0 <= row.category <= categories.CATEGORIES and row.label for row in result
    )


def test_out_of_vocabulary_words_affect_estimate(spark, monkeypatch):
    monkeypatch.setattr(counts, "VOCABULARY", 1)
    train_rows = [
        (f"{occupation} {n}", count)
        for occupation, count in (("cook", 9000), ("diver", 9))
        for n in range(20)
    ]
    model = counts.fit_count_model(
        spark.createDataFrame(train_rows, "title string, pdl_count int")
    )
    estimates = dict(
        model.estimate(
            spark.createDataFrame([("head cook",), ("head diver",)], "title string")
        ).collect()
    )
    assert estimates["head cook"] > 10 * estimates["head diver"]


def test_category_model_recovers_synthetic_clusters_using_related_titles(
    spark, tmp_path
):
    occupations = [
        ("kitchen", "chef", "cook"),
        ("software", "developer", "tester"),
        ("ward", "nurse", "surgeon"),
    ]
    groups = [
        [
            f"{seniority} {field} {role}"
            for seniority in ("senior", "junior", "lead")
            for role in roles
        ]
        + [f"lead {n}"]
        for n, (field, *roles) in enumerate(occupations)
    ]
    titles_df = create_df(
        spark, JOB_TITLES, [(title, 1) for group in groups for title in group]
    )
    related_df = create_df(
        spark,
        RELATED_TITLES,
        [(n, group[-1], group[0]) for n, group in enumerate(groups)],
    )
    titles_by_category = defaultdict(list)
    model, assignments_df = categories.fit_category_model(
        titles_df, related_df, categories=3
    )
    for row in assignments_df.collect():
        titles_by_category[row.category].append(row.job_title)
    assert sorted(map(sorted, titles_by_category.values())) == sorted(
        map(sorted, groups)
    )

    model.save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert rows(
        categories.assign_categories(titles_df, related_df, loaded_model)
    ) == rows(assignments_df)


def test_categories_separate_groups_that_differ_only_in_rare_words(spark):
    common_words = " ".join(f"word{n}" for n in range(300))
    groups = [
        [f"{words} {n}" for n in range(size)]
        for words, size in ((common_words, 20), ("diver", 4), ("luthier", 4))
    ]
    titles_df = create_df(
        spark, JOB_TITLES, [(title, 1) for group in groups for title in group]
    )
    _, assignments_df = categories.fit_category_model(
        titles_df, RELATED_TITLES.empty(spark), categories=3
    )
    labels = dict(assignments_df.select("job_title", "label").collect())
    assert [set(map(labels.get, group)) for group in groups] == [
        {"word0, word1, word10"},
        {"diver"},
        {"luthier"},
    ]
