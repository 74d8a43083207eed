"""Every job with a SQL definition matches it exactly on sample, edge-case and empty data."""

import pytest

from tallyhouse.definitions import sql_definitions
from tallyhouse.jobs import JOBS
from tests.support.results import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    run_sql,
    settings,
)
from tests.support.running import get_selected_test_params, run_cases_concurrently

DEFINITIONS = sql_definitions()
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def runs(request, spark):
    """Run the selected jobs concurrently to save time; return the input directory and results."""
    input_dir = request.getfixturevalue(request.param)

    def run_job(name):
        result = JOBS[name](spark, input_dir)
        return result.toArrow(), result._jdf.queryExecution().executedPlan().toString()

    job_names = [
        case["name"]
        for case in get_selected_test_params(request)
        if case["runs"] == request.param
    ]
    with settings(
        spark, LARGE_INPUT_SETTINGS if request.param == "awkward_dir" else {}
    ):
        return input_dir, run_cases_concurrently(run_job, job_names)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_sql_definition(runs, name):
    input_dir, results = runs
    actual, plan = results[name].result()
    expected = run_sql(DEFINITIONS[name], input_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert not [node for node in UNSCALABLE_NODES if node in plan]
