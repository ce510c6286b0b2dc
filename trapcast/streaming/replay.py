"""Replay historical data to backfill a streaming job or validate it against its batch equivalent.

All rows are replayed unchanged, split across several batches. Data already in the landing
directory is never rewritten, so an interrupted backfill can be resumed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapcast.filesystem import Folder
from trapcast.sources.csv_lines import LINE_BREAK, add_file_metadata, write_files
from trapcast.sources.tables import read_table
from trapcast.streaming.job import StreamJob, read_table_stream

DEFAULT_NUM_BATCHES = 3


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    landing_dir: str,
    exclude_cols: Collection[str] = (),
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Copy a table to ``landing_dir`` and stream it in roughly ``num_batches`` micro-batches.

    ``exclude_cols`` lists columns to omit from the copy, as the job neither reads nor stores them.
    """
    df = read_table(spark, data_dir, table).drop(*exclude_cols)

    def write_parquet(path: str) -> None:
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)

    Folder(spark, landing_dir).publish_folder(table, write_parquet)
    table_dir = f"{landing_dir}/{table}"
    num_files = len(spark.read.schema(df.schema).parquet(table_dir).inputFiles())
    return read_table_stream(
        spark, table_dir, table, math.ceil(num_files / num_batches)
    ).drop(*exclude_cols)


def replay_files(
    lines: DataFrame,
    landing_dir: str,
    build_job: Callable[[DataFrame], StreamJob],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> StreamJob:
    """Publish whole archived files to ``landing_dir`` in batches, resuming the job after each."""
    spark = lines.sparkSession
    reader = spark.readStream.schema("value string, delivery int, file_name string")
    for delivery in range(num_batches):
        batch_lines = lines.filter(
            F.pmod(F.xxhash64("file_name"), num_batches) == delivery
        )
        Folder(spark, landing_dir).publish_folder(
            f"{delivery=}", partial(write_files, batch_lines)
        )
        job = build_job(
            add_file_metadata(reader.text(landing_dir, lineSep=LINE_BREAK), landing_dir)
        ).catch_up()
    return job
