"""Check each exact job against hand-computed rows to catch bugs shared with its reference SQL."""

import pytest

from tests.cases import (
    lab_cases,
    landing_cases,
    slide_cases,
    specimen_cases,
    subject_cases,
)
from tests.support import (
    to_multiset,
    collect_multiset,
    run_jobs_concurrently,
    get_reference_sql,
    write_tables,
)
from trialweave.cli import BATCH_JOBS

CASE_MODULES = (subject_cases, lab_cases, specimen_cases, slide_cases, landing_cases)
CASES = {name: case for module in CASE_MODULES for name, case in module.CASES.items()}

# These jobs are covered in test_dashboards.py, which also checks their published files.
DASHBOARDS = {"trial_dashboard", "tissue_dashboard"}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    cases_dir = tmp_path_factory.mktemp("cases")

    def run_case(name):
        tables = write_tables(cases_dir / name, **CASES[name].tables)
        return collect_multiset(
            BATCH_JOBS[name](spark, tables), *CASES[name].shown.split()
        )

    return run_jobs_concurrently(request, run_case)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_expected_rows(results, name):
    assert results[name].result() == to_multiset(CASES[name].expected)


def test_every_job_with_reference_sql_has_a_case():
    assert {name for name in BATCH_JOBS if get_reference_sql(name)} == {
        *CASES,
        *DASHBOARDS,
    }
