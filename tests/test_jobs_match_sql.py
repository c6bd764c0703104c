"""Tests that each built-in job with a reference SQL query returns the same result as that query."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import snapdelta.queries
from tests.result_types import assert_result_schema
from tests.support import bag, physical_plan, collect_tuples

# Floating-point sums depend on summation order, so averages are compared to 10 significant digits.
AVERAGING_JOBS = {"join_air_weather_by_bucket", "refresh_summary_from_diff"}


def jobs_with_sql():
    for module_info in pkgutil.iter_modules(snapdelta.queries.__path__):
        module = importlib.import_module(f"snapdelta.queries.{module_info.name}")
        for name, job in vars(module).items():
            if callable(job) and (
                statement := getattr(module, f"{name.upper()}_SQL", None)
            ):
                yield pytest.param(job, statement, id=name)


def round_floats(rows):
    return [
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    ]


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Map each selected job to a future of (DataFrame, rows). Jobs run concurrently, as one leaves most cores idle."""

    def run_and_collect(job):
        result_df = job(spark, data_dir)
        return result_df, collect_tuples(result_df)

    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {job: pool.submit(run_and_collect, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "statement"), list(jobs_with_sql()))
def test_job_matches_reference_sql(outcomes, duck, job, statement):
    result_df, actual = outcomes[job].result()
    sql_result = duck.sql(statement)
    assert result_df.columns == sql_result.columns
    assert_result_schema(job, result_df)

    plan = physical_plan(result_df)
    assert not any(
        slow_op in plan
        for slow_op in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
    )

    expected = sql_result.fetchall()
    if job.__name__ in AVERAGING_JOBS:
        actual = round_floats(actual)
        expected = round_floats(expected)
    assert expected
    unexpected = bag(actual) - bag(expected)
    missing = bag(expected) - bag(actual)
    assert (list(unexpected)[:3], list(missing)[:3]) == ([], [])
