"""Test the physical plan properties that scalability depends on."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapcast.operators.joins import lookup_join, measured_join
from trapcast.queries import observations, predictions


@pytest.fixture
def plan(capsys):
    def get_final_plan(df: DataFrame, mode: str = "simple") -> str:
        df.collect()
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def test_nearest_station_avoids_shuffle(spark, sample_dir, plan):
    plan_text = plan(observations.nearest_station(spark, sample_dir))
    assert "Exchange" not in plan_text
    assert "struct<result_id:bigint,latitude:double,longitude:double>" in plan_text


def test_exact_auc_avoids_broadcast_and_single_partition(
    spark, sample_dir, plan, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan_text = plan(predictions.roc_auc_by_trap_year(spark, sample_dir))
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|BatchEvalPython", plan_text
    )


def test_lookup_join_uses_skew_join_against_aggregate(spark, plan, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_key_expr = "if(id % 3 = 0, 0, id % 999) AS key"
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        skewed_key_expr, "md5(string(id))"
    )
    counts_df = spark.range(999).groupBy(F.col("id").alias("key")).count()
    assert "SortMergeJoin(skew=true)" in plan(
        lookup_join(skewed_df, counts_df, ["key"])
    )


def test_measured_join_broadcasts_only_small_tables(spark, plan, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df, narrow_df = spark.range(100), spark.range(10)
    wide_df = narrow_df.withColumn("note", F.lit("x" * 100))
    assert "Broadcast" in plan(
        measured_join(df, narrow_df, ["id"], max_broadcast_bytes=1000)
    )
    assert "Broadcast" not in plan(
        measured_join(df, wide_df, ["id"], max_broadcast_bytes=1000)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salting_distributes_hot_keys_without_changing_results(spark, configure, how):
    configure({"spark.sql.adaptive.enabled": "false"})
    skewed_key_expr = (
        "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN NULL ELSE int(id % 1000) END AS key"
    )
    df = spark.range(1_500_000).selectExpr("id", skewed_key_expr)
    lookup_df = spark.range(900).toDF("key")

    def collect_partition_checksums(joined_df: DataFrame) -> list:
        return (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("id"))
            .collect()
        )

    _, sizes, sums = zip(
        *collect_partition_checksums(
            lookup_join(df, lookup_df, ["key"], how, salt_by="id")
        )
    )
    _, unsalted_sizes, unsalted_sums = zip(
        *collect_partition_checksums(df.join(lookup_df, "key", how))
    )
    assert (sum(sizes), sum(sums)) == (sum(unsalted_sizes), sum(unsalted_sums))
    assert max(sizes) < 1_500_000 / 4
