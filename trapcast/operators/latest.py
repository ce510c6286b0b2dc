"""Deduplication and upserts with last-write-wins semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def keep_latest(rows: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire row with the highest ``position``.

    Spark applies a top-1 window limit before and after the shuffle, so each task shuffles at most
    one row per key, regardless of the number of duplicates.
    """
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {position} DESC)"
    )
    return (
        rows.selectExpr("*", f"{row_number_sql} AS _recency")
        .filter("_recency = 1")
        .drop("_recency")
    )


def apply_updates(
    stored: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``stored``, replacing matched rows in full and inserting new keys.

    Both tables must have one row per key. The ``outcome`` column is ``kept`` (no update),
    ``inserted`` (new key), ``confirmed`` (identical update) or ``revised`` (changed values).
    """
    values_sql = (
        f"struct({', '.join(name for name in updates.columns if name not in keys)})"
    )
    outcome_sql = """
        CASE
            WHEN _new IS NULL THEN 'kept'
            WHEN _old IS NULL THEN 'inserted'
            WHEN _old <=> _new THEN 'confirmed'
            ELSE 'revised'
        END
    """
    return (
        stored.selectExpr(*keys, f"{values_sql} AS _old")
        .join(updates.selectExpr(*keys, f"{values_sql} AS _new"), list(keys), "full")
        .selectExpr(*keys, "coalesce(_new, _old) AS _row", f"{outcome_sql} AS outcome")
        .select(*keys, "_row.*", "outcome")
    )
