"""Test that row numbering and random splits give the expected counts regardless of partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from trapcast.operators.ordering import add_row_numbers
from trapcast.queries import sampling


def test_row_numbers_are_consecutive_across_partitions_and_restart_per_group(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = (
        spark.range(3000)
        .selectExpr("id", "if(id % 3 = 0, 'a', 'b') AS kind")
        .repartition(5)
    )
    numbered_rows = add_row_numbers(
        df, [F.desc("id")], "number", start=10, restart_on="kind"
    ).collect()
    for kind, size in (("a", 1000), ("b", 2000)):
        row_numbers = [
            row.number
            for row in sorted(numbered_rows, reverse=True)
            if row.kind == kind
        ]
        assert row_numbers == list(range(10, 10 + size))


def test_shuffle_split_is_permutation_uncorrelated_with_ids(spark, sample_dir):
    pdf = sampling.shuffle_split(spark, sample_dir).toPandas()
    assert sorted(pdf.shuffle_no) == list(range(1, len(pdf) + 1))
    assert ((pdf.split == "train") == (pdf.shuffle_no <= len(pdf) * 8 // 10)).all()
    assert abs(pdf.result_id.rank().corr(pdf.shuffle_no)) < 0.05


def test_random_holdout_samples_one_third_of_labelled_rows(spark, awkward_dir):
    pdf = sampling.random_holdout(spark, awkward_dir).toPandas()
    assert set(pdf.wnv_present) == {0, 1}
    assert pdf.held_out.sum() == -(-len(pdf) * 33 // 100)


def test_approximate_holdout_samples_ten_percent_per_label(spark, sample_dir):
    pdf = sampling.approximate_holdout(spark, sample_dir).toPandas()
    for _, held_out in pdf.groupby("wnv_present", dropna=False).held_out:
        assert (
            abs(held_out.sum() - len(held_out) / 10) <= 2 + 1.5 * len(held_out) ** 0.5
        )
