import functools
import itertools
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from ambit.session import build_session
from ambit.sources.files import create_text
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import TINY_LIMITS, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # With large memory pages, zeroing and garbage collection would dominate thousands of tiny tasks.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("ambit-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["compact", "partitioned"])
def any_plan(request, spark):
    """Run a test with default limits, then with limits low enough to force every operator's partitioned plan."""
    with session_settings(spark, TINY_LIMITS if request.param == "partitioned" else {}):
        yield request.param


@pytest.fixture(scope="session")
def typical_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["typical", "odd"])
def filled_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["typical", "odd", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def result_of(spark, typical_dir, odd_dir, empty_dir):
    """Provide a function that returns a named query's cached result for a data directory as an Arrow table.

    A single small query leaves most cores idle, so each query runs on all three directories concurrently.
    """

    @functools.cache
    def run_on_all_dirs(query):
        def run_query(directory):
            return query(spark, directory).toArrow()

        with ThreadPoolExecutor() as pool:
            return {
                directory: pool.submit(run_query, directory)
                for directory in (typical_dir, odd_dir, empty_dir)
            }

    return lambda query, directory: run_on_all_dirs(query)[directory].result()


@pytest.fixture
def inbox(tmp_path) -> Path:
    """Create an empty landing directory for input files."""
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Provide a context manager that fails a job just before its n-th commit, after the data is written."""

    @contextmanager
    def inject_commit_failure(n=1):
        commit_counter = itertools.count(1)

        def create_or_fail(*args):
            if next(commit_counter) == n:
                raise RuntimeError("stopped by the test")
            create_text(*args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr("ambit.sources.store.create_text", create_or_fail)
            yield

    return inject_commit_failure
