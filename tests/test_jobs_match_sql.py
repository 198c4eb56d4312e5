"""Tests that compare every job that has an exact result with its reference SQL."""

import re
import threading

import pytest

from tests.support import (
    assert_matches_sql,
    large_input_plans,
    get_physical_plan,
    get_sample_tables_dir,
    run_jobs_concurrently,
    get_reference_sql,
)
from trialweave import workspace
from trialweave.cli import BATCH_JOBS

JOBS_WITH_SQL = [name for name in BATCH_JOBS if get_reference_sql(name)]

# Matches all-pairs joins, Python operators that run outside the JVM, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = (
    r"CartesianProduct|NestedLoopJoin|ArrowEval|BatchEval|InPandas|InArrow"
    r"|Window .*\n.*Sort .*\n.*SinglePartition"
)


@pytest.fixture(scope="module")
def sample_outcomes(request, spark):
    tables_dir = get_sample_tables_dir("sf0.01")

    def check_job(name):
        assert_matches_sql(
            BATCH_JOBS[name](spark, tables_dir), get_reference_sql(name), tables_dir
        )

    return run_jobs_concurrently(request, check_job)


@pytest.fixture(scope="module")
def hostile_outcomes(request, spark, hostile):
    """Check each job, capturing the physical plans of its checkpoints and final result."""
    thread_state = threading.local()
    original_store = workspace.store

    def recording_store(df, location):
        thread_state.plans.append(get_physical_plan(df))
        return original_store(df, location)

    def check_job(name):
        thread_state.plans = []
        result_df = BATCH_JOBS[name](spark, hostile)
        assert_matches_sql(result_df, get_reference_sql(name), hostile)
        return "\n".join([*thread_state.plans, get_physical_plan(result_df)])

    with large_input_plans(spark), pytest.MonkeyPatch.context() as patch:
        patch.setattr(workspace, "store", recording_store)
        return run_jobs_concurrently(request, check_job)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(sample_outcomes, name):
    sample_outcomes[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_scalable_plans(hostile_outcomes, name):
    plans = hostile_outcomes[name].result()
    assert not re.findall(UNSCALABLE_PLAN_PATTERN, plans)
    assert not re.findall(r"(?:Sort |Aggregate\().*file_text", plans)
