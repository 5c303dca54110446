"""Run every job on sample, edge-case and empty extracts, checking that its plan scales and it matches its SQL definition."""

import re
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import Row

from tests.support import assert_same_rows, get_physical_plan, query_duckdb
from wardlight.catalog import available_jobs, options, get_job_description
from wardlight.definitions import list_defined_jobs, get_job_sql

JOBS = available_jobs()

# The edge-case extracts run with broadcast joins disabled to exercise salted joins and Bloom filters on those rows.
SESSION_FIXTURES = {
    "sample_dir": "spark",
    "odd_dir": "shuffling_spark",
    "empty_dir": "spark",
}

UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


class JobResult(NamedTuple):
    columns: list[tuple[str, str]]
    rows: list[Row]
    plan: str


@pytest.fixture(scope="module")
def checked_writes(spark):
    """Fail any job that writes or checkpoints an unscalable plan, since the result's plan would no longer show it."""
    dataframe_cls = type(spark.range(0))

    def with_plan_check(action):
        def wrapper(df, *args):
            assert not UNSCALABLE_OPERATORS.search(
                df._jdf.queryExecution().sparkPlan().toString()
            )
            return action(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls, "write", property(with_plan_check(dataframe_cls.write.fget))
        )
        patch.setattr(
            dataframe_cls, "checkpoint", with_plan_check(dataframe_cls.checkpoint)
        )
        yield


@pytest.fixture(scope="module")
def outcomes(request, checked_writes):
    """Yield futures for the selected jobs, which run concurrently because query planning dominates small jobs."""

    def run_job(session, job, data_dir, dataset):
        schema_option = {"schema": dataset} if "schema" in options(JOBS[job]) else {}
        result_df = JOBS[job](session, data_dir, **schema_option)
        return JobResult(
            result_df.dtypes, result_df.collect(), get_physical_plan(result_df)
        )

    get_fixture = request.getfixturevalue
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job"
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (job, dataset): pool.submit(
            run_job,
            get_fixture(SESSION_FIXTURES[dataset]),
            job,
            get_fixture(dataset),
            dataset,
        )
        for job, dataset in (
            (params["job"], params["data"]) for params in selected_params
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SESSION_FIXTURES)
@pytest.mark.parametrize("job", JOBS)
def test_job(request, outcomes, job, data):
    job_result = outcomes[job, data].result()
    assert not UNSCALABLE_OPERATORS.search(job_result.plan)
    assert job_result.rows or data == "empty_dir"
    if job in list_defined_jobs():
        expected_dtypes, expected_rows = query_duckdb(
            request.getfixturevalue(data), get_job_sql(job)
        )
        assert job_result.columns == expected_dtypes
        assert_same_rows(job_result.rows, expected_rows)


def test_every_sql_definition_has_a_job():
    assert set(list_defined_jobs()) <= set(JOBS)


def test_every_job_has_a_description():
    assert all(get_job_description(job).endswith(".") for job in JOBS.values())
