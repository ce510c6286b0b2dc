"""Exact deduplication, so that heavily duplicated texts do not bias corpus statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapcast.operators.joins import fits_broadcast
from trapcast.runtime import materialize


def distinct_rows(df: DataFrame) -> DataFrame:
    """Return the equivalent of ``df.distinct()``, optimised for large, mostly unique rows.

    Only rows with a duplicate hash are shuffled, provided those hashes can be broadcast.
    """
    hashed = df.selectExpr("*", "xxhash64(*) AS _digest")
    dup_hashes = materialize(
        hashed.groupBy("_digest").count().filter("count > 1").drop("count")
    )
    if not fits_broadcast(dup_hashes):
        return materialize(df.distinct())
    unique_df, duplicates_df = (
        hashed.join(F.broadcast(dup_hashes), "_digest", how).drop("_digest")
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(materialize(duplicates_df.distinct()))
