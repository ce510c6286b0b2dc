"""Helpers for shared working folders, materialized intermediate results and concurrent Spark jobs."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trapcast.filesystem import TemporaryFolder

T = TypeVar("T")

# The maximum keeps window operations in memory; the minimum justifies the overhead of a task.
_MOST_ROWS_PER_TASK = 100_000
_LEAST_ROWS_PER_TASK = 10_000

# Sorting, joining or grouping this many narrow rows uses tens of megabytes.
NARROW_ROWS_PER_TASK = 250_000

_current_scratch: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch", default=None
)


@functools.cache
def _create_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="trapcast-")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors can access.

    If none is configured, fall back to a temporary folder in local mode and raise otherwise.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _create_local_temp_folder()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/trapcast-{purpose}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate files, deleted on application exit at the latest."""
    folder = _current_scratch.get() or TemporaryFolder(spark, get_shared_folder(spark))
    return f"{folder.path}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete intermediate files created by the ``with`` block or threads it starts."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _current_scratch.set(folder)
    try:
        yield
    finally:
        _current_scratch.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to truncate its lineage.

    The result is computed once and survives executor loss. Unlike a checkpoint, the Parquet copy
    supports column pruning and predicate pushdown.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Like :func:`materialize`, but delete the intermediate files used to compute the result."""
    path = new_scratch_path(spark)
    with short_lived_scratch(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_pushdown_barrier(rows: DataFrame, *column_exprs: str) -> DataFrame:
    """Add expensive SQL columns through a single-row generator to block predicate pushdown.

    Spark inlines a regular column's expression into every downstream filter that references it,
    but cannot push such a filter below a generator.
    """
    return rows.selectExpr(
        "*", f"inline_outer(array(struct({', '.join(column_exprs)})))"
    )


def repartition_by_row_count(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count to keep partition size bounded.

    AQE sizes partitions by compressed bytes, which greatly underestimates window memory usage.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    extra_partitions = max(
        row_count // _MOST_ROWS_PER_TASK,
        min(row_count // _LEAST_ROWS_PER_TASK, parallelism - 1),
    )
    return rows.repartition(extra_partitions + 1, *keys)


def repartition_if_large(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Like :func:`repartition_by_row_count`, for narrow rows about to be shuffled by ``keys``.

    Inputs that fit in one task per core are returned unchanged and left to AQE.
    """
    spark = rows.sparkSession
    num_partitions = row_count // NARROW_ROWS_PER_TASK + 1
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return rows
    return rows.repartition(
        max(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys
    )


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. coefficients) via Arrow, so no Python worker is needed."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    The threads inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [_submit_action(spark, pool, action) for action in actions]
        return [future.result() for future in futures]


@contextmanager
def in_background(spark: SparkSession, action: Callable[[], object]) -> Iterator[None]:
    """Run a Spark action in a background thread and wait for it when the ``with`` block exits."""
    with ThreadPoolExecutor(1) as pool:
        future = _submit_action(spark, pool, action)
        yield
        future.result()


def _submit_action(
    spark: SparkSession, pool: ThreadPoolExecutor, action: Callable[[], T]
) -> Future[T]:
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
