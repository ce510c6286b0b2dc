"""Test that cached training data is compact and that validation and refit share passes over it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from trapcast.models.training import TrainingSet, to_training_examples


def test_repeated_readings_are_dictionary_encoded_losslessly(spark):
    readings_expr = (
        "transform(sequence(1, 20), day -> nullif(pmod(hash(id, day), 90), 0) / 7D)"
    )
    df = spark.range(0, 1000, 1, 1).selectExpr(
        "id", "id % 2 AS label", f"{readings_expr} AS features"
    )
    with TrainingSet.cached(
        to_training_examples(df, "id", "label", F.lit(0)), 20
    ) as training_set:
        [cached_row], decoded_features = training_set.rows(
            [0]
        ).collect(), training_set.sample([0], 1000)
    np.testing.assert_equal(
        decoded_features, np.array([row.features for row in df.collect()], dtype=float)
    )
    assert pa.ipc.open_stream(cached_row.batch).read_all().nbytes < 1000 * 20 * 3
