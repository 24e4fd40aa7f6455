"""Compare every job that has an exact result with the row-by-row reference model."""

from inspect import getfullargspec

import pytest

from kitroom.cli import get_registered_jobs
from kitroom.session import MAX_GROUP_ROWS
from tests.model import audits, files, numbering, reports, transfers
from tests.support import assert_same_rows, load_tables, settings

JOBS = {
    name: job
    for name, job in get_registered_jobs().items()
    if getfullargspec(job).args[1] == "data_dir"
}
MODELS = {
    name: getattr(module, name)
    for module in (files, numbering, audits, reports, transfers)
    for name in JOBS
    if hasattr(module, name)
}

# Low thresholds let a small dataset exercise the code paths for very large teams and files. The
# time zone switches to daylight saving time within the feeds' time range.
LARGE_SCALE_CONF = {
    MAX_GROUP_ROWS: 40,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
    "spark.sql.session.timeZone": "Europe/Madrid",
}


@pytest.fixture(scope="module")
def results(spark, run_jobs, odd_dir):
    with settings(spark, LARGE_SCALE_CONF):
        return run_jobs(odd_dir)


@pytest.mark.parametrize("name", MODELS)
def test_job_matches_reference_model_on_edge_cases(results, odd_dir, name):
    expected = list(MODELS[name](load_tables(odd_dir)))
    assert expected
    assert_same_rows(results[name].result().to_pylist(), expected)


def test_only_approximate_jobs_lack_a_reference_model():
    approx_prefixes = (
        "approx_",
        "estimate_",
        "squad_clusters",
        "signing_network_rank",
        "resolve_",
    )
    assert set(MODELS) == {
        name for name in JOBS if not name.startswith(approx_prefixes)
    }
