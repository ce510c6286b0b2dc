"""Shared fixtures, including a session-scoped SparkSession and two data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import awkward
from trapcast.queries.catalog import QUERIES
from trapcast.runtime import small_table

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(small_table, spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest provided dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case dataset and return its path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_data_dir(data_dir, awkward.generate_tables())
    return str(data_dir)


class QueryResults:
    """Cache of query results, keyed by query name and data directory.

    Small queries spend most of their time waiting, so they run concurrently.
    """

    def __init__(self, spark: SparkSession, pool: ThreadPoolExecutor) -> None:
        self._spark, self._pool = spark, pool
        self._started: dict[tuple[str, str], Future] = {}

    def start(self, name: str, data_dir: str) -> Future:
        if (name, data_dir) not in self._started:
            future = self._pool.submit(
                lambda: QUERIES[name](self._spark, data_dir).toArrow()
            )
            self._started[name, data_dir] = future
        return self._started[name, data_dir]

    def __call__(self, name: str, data_dir: str) -> pa.Table:
        return self.start(name, data_dir).result()


@pytest.fixture(scope="module")
def results(spark: SparkSession) -> Iterator[QueryResults]:
    pool = ThreadPoolExecutor(4)
    yield QueryResults(spark, pool)
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config values, and restore them on teardown."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
