"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from duebook import build_session
from duebook.catalog import JOBS
from duebook.session import TASK_ROWS_SETTING
from duebook.sources.stored import StoredTable
from tests.awkward import generate_edge_case_tables
from tests.builders import write_books


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "duebook tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_books() -> str:
    """Return the path to a realistic dataset of about a thousand accounts."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_books(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small dataset with many ties, nulls, duplicates and extreme values."""
    return write_books(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="class")
def job_results(
    request: pytest.FixtureRequest, spark: SparkSession, books: str
) -> Iterator[dict[str, Future]]:
    """Run the jobs for the class's selected tests on ``books`` and yield futures keyed by job name.

    Each test's ``name`` parameter identifies its job. Query planning dominates the runtime on
    small datasets, so jobs run concurrently.
    """
    tests = [item for item in request.session.items if item.cls is request.cls]
    job_names = [test.callspec.params["name"] for test in tests]

    def run_job(name: str) -> pa.Table:
        return JOBS[name](spark, books).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def make_books(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new directory, with all other extracts empty."""
    counter = count()
    return lambda **tables: write_books(tmp_path / f"books{next(counter)}", tables)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_tasks(configure: Callable[[str, object], None]) -> None:
    """Lower the per-task row limit so small inputs exercise the large-input code paths."""
    configure(TASK_ROWS_SETTING, 12)


@pytest.fixture
def stop_before_writing(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Return a function that makes the next write to the named stored table fail, simulating a crash."""
    tables_to_fail = set()
    original_write = StoredTable._write

    def write_or_fail(table: StoredTable, df: DataFrame, kind: str, tag: str) -> None:
        name = Path(table.folder).name
        if name in tables_to_fail and tag not in table.tags():
            tables_to_fail.remove(name)
            raise InterruptedError(f"stopped before {name}")
        original_write(table, df, kind, tag)

    monkeypatch.setattr(StoredTable, "_write", write_or_fail)
    return tables_to_fail.add
