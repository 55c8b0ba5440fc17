"""Check that every job with a deterministic result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelmart.catalog import JOBS
from reelmart.plain_sql import has_statement
from tests.tables import assert_matches_reference_sql, collect_sorted_rows

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if has_statement(name)]
JOBS_WITH_TOTALS = ["approx_topic_reach", "persist_mart"]
JOBS_WITHOUT_REFERENCE_SQL = [
    name for name in JOBS if name not in JOBS_WITH_REFERENCE_SQL + JOBS_WITH_TOTALS
]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark, cluster_settings):
    """Run the selected jobs' comparisons concurrently, since one job leaves most cores idle."""
    input_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "awkward_dir":
        for setting, value in cluster_settings.items():
            session.conf.set(setting, value)

    def compare_job(name):
        assert_matches_reference_sql(JOBS[name](session, input_dir), input_dir, name)

    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [test.callspec.params for test in tests]
    job_names = [case["name"] for case in cases if case["comparisons"] == request.param]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(compare_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITHOUT_REFERENCE_SQL)
def test_jobs_without_reference_sql_return_no_rows_on_empty_tables(
    spark, empty_dir, name
):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_totals_are_zero_on_empty_tables(spark, empty_dir):
    assert collect_sorted_rows(JOBS["approx_topic_reach"](spark, empty_dir)) == [
        (None, 0, 0, 0)
    ]
    assert [
        count
        for _, count in collect_sorted_rows(JOBS["persist_mart"](spark, empty_dir))
    ] == [0] * 9
