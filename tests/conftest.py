import os
import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from menagerie.session import open_session
from menagerie.sources.folders import Folder
from tests.odd_rows import add_edge_case_rows
from tests.support import DataFolder

# Each example runs a Spark job, so use few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# These jobs deploy objects with the same names to the shared SQL catalog, so they must not run concurrently.
CATALOG_LOCKS = dict.fromkeys(
    ["warehouse_deploy", "data_load_to_warehouse"], threading.Lock()
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = open_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so the tests use one with an unusual offset.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root():
    """The directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_sample(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_sample(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_sample(small_sample, tmp_path_factory):
    """The small sample with edge-case rows added."""
    folder = DataFolder(tmp_path_factory.mktemp("odd"))
    folder.add_all_of(small_sample)
    add_edge_case_rows(folder)
    return folder.path


@pytest.fixture(scope="session")
def empty_sample(tmp_path_factory):
    return DataFolder(tmp_path_factory.mktemp("empty")).path


@pytest.fixture
def data(tmp_path):
    """Empty input tables for the test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def work(spark, tmp_path):
    return Folder(spark, str(tmp_path / "work"))


@pytest.fixture(scope="module")
def started_scenarios():
    pool = ThreadPoolExecutor(4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def check_job(spark, started_scenarios, request, name):
    """Run ``scenario(session, name)`` for a test that is parametrized by job name.

    Jobs on small tables leave most cores idle, so the test's first case submits the scenario for all of its selected
    cases, each in a separate session. Every case then waits for its own result.
    """
    pool, futures = started_scenarios

    def check(scenario):
        def run_scenario(job_name):
            with CATALOG_LOCKS.get(job_name, nullcontext()):
                scenario(spark.newSession(), job_name)

        if request.function not in futures:
            job_names = [
                case.callspec.params["name"]
                for case in request.session.items
                if case.obj is request.function
            ]
            futures[request.function] = {
                job_name: pool.submit(run_scenario, job_name) for job_name in job_names
            }
        futures[request.function][name].result()

    return check
