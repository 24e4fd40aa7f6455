from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pytest

from kitroom.cli import get_registered_jobs
from kitroom.scratch import CHECKPOINT_DIR
from kitroom.session import session_builder
from tests.odd_league import odd_league
from tests.support import SEED, write_tables

# The optimizing JIT compiler costs more than it saves on tiny tables.
SHORT_RUN_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("kitroom-tests")
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", SHORT_RUN_JVM_OPTIONS)
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd_league"), **odd_league(SEED))


@pytest.fixture(scope="module")
def run_jobs(spark, request):
    """Concurrently run the jobs given by the ``name`` parameter of a module's selected tests.

    Jobs on tables this small are mostly idle, so this saves minutes. Each test gets its job's
    completed future, which holds either the Arrow table or the exception.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    job_names = {
        test.callspec.params["name"] for test in tests if "name" in test.fixturenames
    }

    def run_all(data_dir):
        def run_job(name):
            return get_registered_jobs()[name](spark, data_dir).toArrow()

        with ThreadPoolExecutor(max_workers=4) as pool:
            return {
                name: pool.submit(run_job, name)
                for name in sorted(job_names, reverse=True)
            }

    return run_all


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def early_runs(spark, odd_dir, tmp_path_factory, request):
    """Run all self-contained Spark tests concurrently, each with its own session and directory."""

    def run_test(test, test_dir):
        test_args = {
            "spark": spark.newSession(),
            "odd_dir": odd_dir,
            "tmp_path": test_dir,
        }
        test_args |= {
            "output": str(test_dir / "output"),
            **get_parametrized_values(test),
        }
        test.function(
            *(test_args[name] for name in signature(test.function).parameters)
        )

    tests = filter(is_self_contained, request.session.items)
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            test: pool.submit(run_test, test, tmp_path_factory.mktemp("test"))
            for test in tests
        }


@pytest.fixture(autouse=True)
def report_early_run(request):
    """Report a self-contained test's result from ``early_runs``, preserving any traceback."""
    if is_self_contained(request.node):
        future = request.getfixturevalue("early_runs")[request.node]
        request.node.runtest = future.result


def get_parametrized_values(test):
    """Return the test arguments supplied by ``parametrize`` marks rather than by fixtures."""
    mark_argnames = [mark.args[0] for mark in test.iter_markers("parametrize")]
    names = [
        name
        for names in mark_argnames
        for name in ([names] if isinstance(names, str) else names)
    ]
    return {name: test.callspec.params[name] for name in names}


def is_self_contained(test):
    required_fixtures = set(signature(test.function).parameters).difference(
        get_parametrized_values(test)
    )
    return {"spark"} <= required_fixtures <= {"spark", "odd_dir", "tmp_path", "output"}
