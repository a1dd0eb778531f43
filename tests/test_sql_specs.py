"""Check that each query with a SQL spec returns the same result as that spec does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import QUERIES, assert_tables_equal, run_sql
from titlemill.plans.warehouse import queries as warehouse
from titlemill.sql_specs import spec_sql

# Queries with unspecified ID values, mapped to the spec for their other columns and the ID columns it omits.
PARTIAL_SPECS = {
    warehouse.warehouse_build: ("built_pairs", ["id"]),
    warehouse.append_related_with_ids: ("appended_pairs", ["id"]),
    warehouse.load_named_feed: ("feed_rows", ["id"]),
    warehouse.lookup_extend: ("lookup_titles", ["title_id"]),
    warehouse.star_schema_build: (
        "decoded_facts",
        ["job_title_id", "related_title_id"],
    ),
}
QUERIES_WITH_SPECS = list(filter(spec_sql, QUERIES))


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def run_query(query, dataset):
        return query(spark, data_dirs[dataset]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["dataset"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["supplied", "awkward", "empty"])
@pytest.mark.parametrize(
    "query", [*QUERIES_WITH_SPECS, *PARTIAL_SPECS], ids=lambda query: query.__name__
)
def test_query_matches_sql_spec(results, data_dirs, query, dataset):
    spec_name, ignored_columns = PARTIAL_SPECS.get(query, (None, []))
    actual = results[query, dataset].result().drop_columns(ignored_columns)
    assert_tables_equal(actual, run_sql(spec_sql(query, spec_name), data_dirs[dataset]))
