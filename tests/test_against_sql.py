"""Check that each query with reference SQL returns the same rows as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rateloom.queries.catalog import QUERIES, get_reference_sql
from tests.helpers import DATA_SETTINGS, assert_same_rows, to_pandas, run_sql


@pytest.fixture(scope="module")
def results(request, spark, small_dir, awkward_dir):
    """Run the selected cases concurrently in separate Spark sessions, since one tiny query leaves most cores idle."""
    data_dirs = {"small": small_dir, "awkward": awkward_dir}

    def run_case(name, data):
        session = spark.newSession()
        for key, value in DATA_SETTINGS[data].items():
            session.conf.set(key, value)
        return to_pandas(QUERIES[name](session, data_dirs[data])), run_sql(
            data_dirs[data], get_reference_sql(name)
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", DATA_SETTINGS)
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(results, name, data):
    actual, expected = results[name, data].result()
    assert len(expected) > 0
    assert_same_rows(actual, expected)
