"""Shared fixtures: a Spark session, an input directory with edge-case rows added, and one run of each job on it."""

import inspect
import os
import sys
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pytest

from tests.support.inputs import Inputs, write_tables
from tests.support.odd_rows import build_edge_case_tables, build_small_grid
from wattloom.cli import JOBS
from wattloom.session import build_session
from wattloom.sources.store import Store


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR that the jobs are checked on",
    )


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to verify that results do not depend on the session time zone.
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.driver.memory": "8g",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def inputs(request, tmp_path_factory):
    """Return the sample tables combined with the hand-written edge-case rows."""
    sample_dir = Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption(
        "--sample", "sf0.01"
    )
    return Inputs(
        write_tables(
            tmp_path_factory.mktemp("input"), build_edge_case_tables(), sample_dir
        )
    )


@pytest.fixture
def small_input(tmp_path):
    """Create a per-test input directory containing one small, clean grid."""
    return write_tables(tmp_path / "input", build_small_grid())


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "output"))


@dataclass
class Run:
    """A job's result table and the store it published to."""

    table: pa.Table
    store: Store

    @property
    def rows(self):
        return self.table.to_pylist()

    def published(self, name):
        return self.store.read(name).toArrow().to_pylist()


@pytest.fixture(scope="session")
def started_runs(request, spark, inputs, tmp_path_factory):
    """Submit every job the selected tests need. Query planning dominates small jobs, so they run concurrently."""

    def run_job(name, output_dir):
        job = JOBS[name]
        options = (
            {"output_dir": output_dir}
            if "output_dir" in inspect.signature(job).parameters
            else {}
        )
        return Run(
            job(spark, inputs.folder, **options).toArrow(), Store(spark, output_dir)
        )

    job_names = dict.fromkeys(
        mark.args[0]
        for item in request.session.items
        for mark in item.iter_markers("job")
    )
    # The jobs make many short JVM calls, which must not stall while a test's pure Python code holds the GIL.
    sys.setswitchinterval(0.0002)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_job, name, str(tmp_path_factory.mktemp(name)))
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_runs):
    """Wait for the job named in the test's ``job`` marker and return its completed run."""
    return started_runs[request.node.get_closest_marker("job").args[0]].result()


@pytest.fixture(scope="session")
def outcome_of(spark, tmp_path_factory):
    """Yield a function that waits for the result of a scenario test.

    Requesting one scenario submits all scenarios in its directory, since query planning dominates their run time.
    """
    pool, futures = ThreadPoolExecutor(4), {}

    def run_scenario(item, work_dir):
        test_args = {
            "spark": spark,
            "tmp_path": work_dir,
            "store": Store(spark, str(work_dir / "output")),
        }
        if "small_input" in item.fixturenames:
            test_args["small_input"] = write_tables(
                work_dir / "input", build_small_grid()
            )
        test_args |= item.callspec.params if hasattr(item, "callspec") else {}
        item.obj(
            **{name: test_args[name] for name in inspect.signature(item.obj).parameters}
        )

    def get_outcome(target):
        for item in target.session.items:
            if (
                item.get_closest_marker("scenario")
                and item.path.parent == target.path.parent
                and item not in futures
            ):
                futures[item] = pool.submit(
                    run_scenario, item, tmp_path_factory.mktemp("scenario")
                )
        return futures[target].result()

    yield get_outcome
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if not pyfuncitem.get_closest_marker("scenario"):
        return None
    pyfuncitem._request.getfixturevalue("outcome_of")(pyfuncitem)
    return True
