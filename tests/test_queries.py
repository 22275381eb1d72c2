"""Compare each catalog query with its reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from hitledger.plans.catalog import QUERIES
from hitledger.settings import MIN_SLICE_ROWS_SETTING
from tests.compare import assert_matches_sql

# The edge-case ("awkward") tables are small, so the threshold for splitting hot keys is lowered.
# The sample dataset runs with ANSI mode off, which must not affect the results.
CONF_BY_DATASET = {
    "sf0.01": {"spark.sql.ansi.enabled": "false"},
    "awkward": {MIN_SLICE_ROWS_SETTING: "7"},
    "empty": {},
}

CASES = [
    (name, data)
    for data in CONF_BY_DATASET
    for name, query in QUERIES.items()
    if query.sql or data == "empty"
]


def check(spark, name, data, data_dir):
    session = spark.newSession()
    for key, value in CONF_BY_DATASET[data].items():
        session.conf.set(key, value)
    query = QUERIES[name]
    result_df = query.run(session, data_dir)
    plan = result_df._jdf.queryExecution().simpleString()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan), plan
    if query.sql:
        is_ordered = re.search(r"ORDER BY [^()]*$", query.sql) is not None
        assert_matches_sql(result_df, query.sql, data_dir, is_ordered)
    else:
        assert len(result_df.collect()) == (
            168 if name == "forecast_hourly_requests" else 0
        )


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dirs):
    """Yield futures for the selected cases, run concurrently as each is too small to use all cores."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        case: pool.submit(check, spark, *case, data_dirs[case[1]])
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_reference_sql(outcomes, name, data):
    outcomes[name, data].result()
