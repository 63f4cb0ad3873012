"""Tests for the built-in jobs, with fixtures for realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbflow.plans.index import jobs, list_jobs_with_sql
from tests.records import write_tables

# Jobs that describe datasets or columns return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "ingest_all_topics": 6,
    "ingest_resume_after_stop": 15,
    "catalog_lake_datasets": 54,
    "profile_stream_columns": 40,
}


@pytest.fixture(scope="module")
def folders(small_tables, awkward_tables, tmp_path_factory):
    empty_tables = write_tables(tmp_path_factory.mktemp("empty"))
    return {"realistic": small_tables, "awkward": awkward_tables, "empty": empty_tables}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield futures for the selected jobs, run concurrently because one small job leaves most cores idle."""

    def run_job(name: str, tables: str):
        return jobs()[name](spark.newSession(), folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", jobs())
def test_job_handles_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
