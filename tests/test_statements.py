"""Check that every job with a reference SQL statement returns exactly the same result as that statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from filedocket.jobs import JOBS
from filedocket.statements import has_statement
from tests.support import LARGE_SCALE_SETTINGS, assert_matches_statement, create_session

JOBS_WITH_STATEMENTS = {
    job.__name__: job for job in JOBS if has_statement(job.__name__)
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_dir, awkward_dir, empty_dir
) -> Iterator[dict[tuple, Future]]:
    """Submit all selected comparisons to a thread pool up front, since a single small job leaves most cores idle."""
    inputs = {
        "sample": (spark, sample_dir("sf0.01")),
        "awkward": (create_session(spark, LARGE_SCALE_SETTINGS), awkward_dir),
        "empty": (spark, empty_dir),
    }

    def run_comparison(name: str, tables: str) -> None:
        session, input_dir = inputs[tables]
        assert_matches_statement(
            JOBS_WITH_STATEMENTS[name](session, input_dir), name, input_dir
        )

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(8) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_comparison, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_STATEMENTS)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
