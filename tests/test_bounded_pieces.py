"""Test that join and write task sizes stay bounded as a stream's table partitions grow."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from trapcast.operators.joins import lookup_join
from trapcast.streaming import job, weather


def test_large_join_is_partitioned_by_row_count_regardless_of_compression(
    spark, monkeypatch
):
    monkeypatch.setattr("trapcast.runtime.NARROW_ROWS_PER_TASK", 10_000, raising=False)
    row_count = 30_000 * max(spark.sparkContext.defaultParallelism, 8)
    df = spark.range(row_count).selectExpr("id", "id div 2 AS key")
    lookup_df = spark.range(row_count // 4)
    joined = lookup_join(
        df, lookup_df.selectExpr("id AS key", "1 AS found"), ["key"], salt_by="id"
    )
    partition_stats = (
        joined.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("found"))
        .collect()
    )
    _, sizes, match_counts = zip(*partition_stats)
    assert (sum(sizes), sum(match_counts)) == (row_count, row_count // 2) and max(
        sizes
    ) < 12_000


def test_upsert_splits_large_partition_into_bounded_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(job, "NARROW_ROWS_PER_TASK", 200)
    table = job.PartitionedTable(
        spark, str(tmp_path), job.PartitionSpec("month", 1), "station"
    )
    for batch_id, id_range in enumerate([(1000, 3000), (0, 1500)]):
        reports = spark.range(*id_range).selectExpr(
            "id AS reading_id", "id % 2000 AS station", "DATE '2011-06-01' AS obs_date"
        )
        weather._upsert_latest_reports(table, reports, batch_id)
    assert sorted(row.reading_id for row in table.stored.read().collect()) == [
        *range(1000, 3000)
    ]
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < 700
    )
