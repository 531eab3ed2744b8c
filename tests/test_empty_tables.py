"""Tests that every job succeeds on empty input tables."""

import pytest

from tagreel.cli import JOBS
from tests.support import write_small_archive, run_cases_concurrently


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    archive = write_small_archive(
        tmp_path_factory.mktemp("empty"), recognition_class=[], original_video=[]
    )
    yield from run_cases_concurrently(
        request, lambda name: JOBS[name](spark.newSession(), archive).collect()
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_produces_empty_output(request, results, name):
    assert results[request.node].result() == []
