"""Pytest hooks and shared fixtures for the Spark session and test datasets."""

import os
import signal
from pathlib import Path

import pytest

from slotmill.session import build_session
from tests.awkward import write_edge_case_dataset
from tests.brute_force import Chain
from tests.samples import write_dataset
from tests.workers import TESTS_PER_WORKER, run_in_parallel, usable_workers


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="awkward",
        help="Where to run the plans, separated by commas: awkward (sf0.01 plus hostile rows), empty, "
        "or any folder under TEST_DATA_DIR.",
    )
    parser.addoption(
        "--workers",
        type=int,
        default=usable_workers(),
        help="How many processes may run tests at once.",
    )
    parser.addoption(
        "--patience",
        type=int,
        default=600,
        help="After how many seconds a test counts as hanging.",
    )


@pytest.hookimpl(tryfirst=True)
def pytest_runtestloop(session):
    num_workers = min(
        session.config.getoption("workers"), len(session.items) // TESTS_PER_WORKER
    )
    if num_workers < 2 or session.testsfailed or session.config.option.collectonly:
        return None
    run_in_parallel(session, num_workers)
    return True


def pytest_generate_tests(metafunc):
    if "chain" in metafunc.fixturenames:
        metafunc.parametrize(
            "chain",
            metafunc.config.getoption("datasets").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(autouse=True)
def deadline(request):
    signal.signal(signal.SIGALRM, lambda *args: pytest.fail("The test hangs."))
    signal.alarm(request.config.getoption("patience"))
    yield
    signal.alarm(0)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "slotmill-tests",
        "local[2,2]",
        {
            "spark.driver.memory": "2g",
            # Thousands of small jobs run faster with the JVM's optimising (C2) JIT compiler disabled.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
            # As on a cluster, Python workers must not be able to import this package from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            # Limit idle Python workers, which retain caches from earlier tests.
            "spark.python.factory.idleWorkerMaxPoolSize": "6",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def chain(request, data_root, tmp_path_factory) -> Chain:
    base_dataset = Chain(str(data_root / "sf0.01"))
    data_dir = tmp_path_factory.mktemp("dataset")
    if request.param == "awkward":
        write_edge_case_dataset(base_dataset, data_dir)
    elif request.param == "empty":
        write_dataset(
            base_dataset,
            data_dir,
            keep=("idl_files", "prefix_settings", "program_accounts"),
        )
    else:
        data_dir = data_root / request.param
    return Chain(str(data_dir))
