"""Test that each training pass does only the work required by the active tree nodes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from trapcast.models.training import TrainingSet, to_training_examples
from trapcast.operators.scaling import FeatureScaler


def test_sum_by_key_shuffles_only_large_vectors(spark, monkeypatch):
    df = spark.range(0, 100, 1, 2).selectExpr(
        "id", "id % 2 AS label", "array(1D) AS features"
    )
    training_set = TrainingSet(to_training_examples(df, "id", "label", F.lit(0)), 1)
    shuffles = []

    def repartition_spy(input_df, *args, original_repartition=type(df).repartition):
        shuffles.append(args)
        return original_repartition(input_df, *args)

    monkeypatch.setattr(type(df), "repartition", repartition_spy)
    monkeypatch.setattr("trapcast.models.training._VALUES_WORTH_A_TASK", 10)
    for size, expected_shuffles in ((2, 0), (10**8, 1)):
        sums = training_set.sum_by_key(
            [0], lambda batch: [(5, np.bincount(batch.labels))], size
        )
        assert sums[5].tolist() == [50, 50] and len(shuffles) == expected_shuffles
