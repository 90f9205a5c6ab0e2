"""Check that every entry point with a reference SQL query returns the same rows as that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from sharesift.catalog import entry_points, sql_files, get_reference_sql
from tests.compare import assert_matches_sql, connect

JOBS = entry_points()
JOBS_WITH_SQL = [name for name in JOBS if name in sql_files()]


def check(spark, name, data_dir):
    with connect(data_dir) as connection:
        assert_matches_sql(
            JOBS[name](spark, data_dir), connection, get_reference_sql(name)
        )


@pytest.fixture(scope="module")
def messy_outcomes(request, spark, messy_dir):
    """Run the selected checks concurrently, since a small job leaves most cores idle."""
    selected_tests = (
        item for item in request.session.items if "messy_outcomes" in item.fixturenames
    )
    job_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(check, spark, name, messy_dir) for name in job_names}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_reference_sql_on_messy_data(messy_outcomes, name):
    messy_outcomes[name].result()
