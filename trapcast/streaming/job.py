"""Shared components for streaming jobs: sources, checkpointing and partitioned tables."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trapcast.runtime import NARROW_ROWS_PER_TASK, short_lived_scratch, small_table
from trapcast.schema import TABLE_SCHEMAS
from trapcast.sources.csv_lines import LINE_BREAK, add_file_metadata
from trapcast.sources.store import ExpiringTable, StoredTable

# A micro-batch ID, or None for rows that did not come from the stream.
BatchId = int | None

# Target number of full sub-partitions per task, so that hashing balances tasks fairly evenly.
_PARTS_PER_TASK = 2


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder, using the declared schema of the named table."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return reader.options(**_batch_size_options(files_per_batch)).parquet(folder)


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the text files in a folder. Files must be added by an atomic rename."""
    reader = spark.readStream.options(**_batch_size_options(files_per_batch))
    return add_file_metadata(reader.text(folder, lineSep=LINE_BREAK), folder)


def _batch_size_options(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}


@dataclass(frozen=True)
class StreamJob:
    """A streaming source and the function that applies each of its micro-batches to ``table``.

    The checkpoint is stored alongside the tables under ``output``, because the batch IDs that the
    tables record are only valid for that checkpoint.
    """

    source: DataFrame
    process: Callable[[DataFrame, BatchId], None]
    table: StoredTable
    output: str

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the job, with a trigger such as ``processingTime="1 minute"``."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(batch_df.sparkSession):
                self.process(batch_df, batch_id)

        writer = self.source.writeStream.foreachBatch(process_with_cleanup)
        writer = writer.option("checkpointLocation", f"{self.output}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> StreamJob:
        """Process all available data, then stop. Create empty tables if no data has arrived yet."""
        self.start(availableNow=True).awaitTermination()
        if not self.table.exists():
            self.process(
                self.source.sparkSession.createDataFrame([], self.source.schema), None
            )
        return self

    def result(self) -> DataFrame:
        """Return the current contents of the job's table, without the partition column."""
        df = self.table.read()
        return df.drop(self.table.partition) if self.table.partition else df


@dataclass(frozen=True)
class PartitionSpec:
    """Partitioning by time period and key hash bucket, so a late row rewrites only one partition.

    Choose ``buckets`` so that a partition holds at most a few million rows. The spec cannot be
    changed after the table is created.
    """

    period: Literal["week", "month", "year"] = "week"
    buckets: int = 16


class PartitionedTable:
    """A stored table partitioned by the period of a date column and the hash of a ``key`` column.

    ``part`` holds the names of the partition and salt columns added by :meth:`in_parts`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: PartitionSpec,
        key: str,
        date: str = "obs_date",
    ) -> None:
        self._name = f"{layout.period}_by_{layout.buckets}"
        self.stored = ExpiringTable(spark, path, partition=self._name)
        period = f"unix_date(trunc({date}, '{layout.period}'))"
        bucket = f"pmod(xxhash64(string({key})), {layout.buckets})"
        self._piece = f"{period} * {layout.buckets}L + {bucket} AS {self._name}"
        self.part = (self._name, "_part")

    def pieces_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values for the rows in ``df``."""
        return self.stored.partitions_of(df.selectExpr(self._piece))

    def sizes_of(self, df: DataFrame) -> Counter[str]:
        """Count the rows of ``df`` per table partition."""
        counts = df.selectExpr(self._piece).groupBy(self._name).count().collect()
        return Counter({str(partition): count for partition, count in counts})

    def in_parts(
        self, df: DataFrame, row_counts: Counter[str], *salt_cols: str
    ) -> DataFrame:
        """Salt table partitions into sub-partitions and repartition by them to bound task size.

        Rows of a partition with equal ``salt_cols`` share a sub-partition. A window whose partition
        keys include ``part``, followed by :meth:`write`, needs no further shuffle.
        """
        spark = df.sparkSession
        rows_per_salt = NARROW_ROWS_PER_TASK / _PARTS_PER_TASK
        salt_counts = [
            (int(partition), math.ceil(count / rows_per_salt))
            for partition, count in row_counts.items()
        ]
        salt_counts_df = F.broadcast(
            small_table(spark, salt_counts, f"{self._name} bigint, _parts int")
        )
        salt_expr = f"pmod(xxhash64({', '.join(salt_cols)}), nvl(_parts, 1)) AS _part"
        min_tasks = min(len(salt_counts), spark.sparkContext.defaultParallelism)
        return (
            df.selectExpr("*", self._piece)
            .join(salt_counts_df, self._name, "left")
            .selectExpr(*df.columns, self._name, salt_expr)
            .repartition(
                max(row_counts.total() // NARROW_ROWS_PER_TASK + 1, min_tasks),
                *self.part,
            )
        )

    def write(self, df: DataFrame, batch_id: BatchId) -> None:
        """Like :meth:`replace`, but for data already repartitioned by :meth:`in_parts`."""
        output_df = df.selectExpr(f"* EXCEPT ({', '.join(self.part)})", self._name)
        self.stored.replace_partitions(output_df, batch_id)

    def read(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, without the partition column."""
        return self.stored.read(partitions).drop(self._name)

    def replace(self, df: DataFrame, batch_id: BatchId) -> None:
        """Overwrite the partitions affected by ``df``, unless this batch is already committed."""
        rebalanced = df.selectExpr("*", self._piece).hint("rebalance", self._name)
        self.stored.replace_partitions(rebalanced, batch_id)

    def upsert(
        self,
        df: DataFrame,
        batch_id: BatchId,
        merge_fn: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
    ) -> None:
        """Rewrite partitions by applying ``merge_fn`` to the union of their stored rows and ``df``.

        ``partitions`` defaults to those affected by ``df`` and must include them if given.
        """
        if self.stored.exists():
            df = df.unionByName(
                self.read(self.pieces_of(df) if partitions is None else partitions)
            )
        self.replace(merge_fn(df), batch_id)

    def with_stored(
        self, df: DataFrame, also: Collection[str] = ()
    ) -> tuple[DataFrame, Counter[str]]:
        """Union ``df`` with the stored rows of its partitions and of the partitions in ``also``.

        Return the union and its row count per partition.
        """
        row_counts = self.sizes_of(df)
        if not self.stored.exists():
            return df, row_counts
        existing = self.read({*row_counts, *also}).select(*df.columns)
        return df.unionByName(existing), row_counts + self.sizes_of(existing)
