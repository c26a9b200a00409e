"""Test that every job with a SQL definition returns the same result as that definition."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext

import pytest

from tests.support import assert_matches_definition, job_name, settings
from tillroll.definitions import load_sql_definition
from tillroll.operators import repeats, skew
from tillroll.plans.jobs import JOBS

JOBS_WITH_SQL = [job for job in JOBS.values() if load_sql_definition(job)]


@contextmanager
def as_if_large(spark):
    """Disable auto-broadcast, lower the hot-key threshold to 3 rows and use non-default config."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ansi.enabled": "false",
    }
    with settings(spark, conf_overrides), pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "PROBE_FRACTION", 1.0)
        patch.setattr(skew, "HOT_KEY_ROWS", 3)
        patch.setattr(repeats, "CHUNK_ROWS", 2)
        yield


SCENARIOS = {
    "generated": ("generated_small", nullcontext),
    "awkward": ("awkward", nullcontext),
    "empty": ("empty", nullcontext),
    "as_if_large": ("awkward", as_if_large),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(spark, request):
    """Run the selected jobs' comparisons concurrently to save time; return a future per job."""
    fixture_name, scenario_context = SCENARIOS[request.param]
    location = request.getfixturevalue(fixture_name)
    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]

    def compare(job):
        assert_matches_definition(job(spark, location), job, location)

    with scenario_context(spark), ThreadPoolExecutor(6) as pool:
        selected_jobs = {test.callspec.params["job"] for test in tests}
        return {job: pool.submit(compare, job) for job in selected_jobs}


@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=job_name)
def test_job_matches_sql_definition(comparisons, job):
    comparisons[job].result()
