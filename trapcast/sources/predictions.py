"""Write predictions as CSV with an ``Id,WnvPresent`` header, one row per request in request order."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trapcast.functions.numeric import apply_threshold
from trapcast.sources.store import StoredTable

log = logging.getLogger(__name__)

# Follow RFC 4180 and preserve ids exactly, including surrounding whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def get_prediction_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the prediction table at ``path``. Use ``folders()`` to find its current part files."""
    return StoredTable(spark, path, file_format="csv", options=_CSV_OPTIONS)


def write_probabilities(
    predictions: DataFrame, path: str, *, single_file: bool = False
) -> StoredTable:
    """Overwrite the output at ``path`` with each request's ``probability``."""
    return _write(predictions, F.col("probability"), path, single_file)


def write_decisions(
    predictions: DataFrame,
    path: str,
    *,
    cut: float = 0.5,
    below: bool = False,
    single_file: bool = False,
) -> StoredTable:
    """Overwrite the output at ``path`` with a ``True`` or ``False`` decision for each request.

    ``True`` means the probability is above the ``cut`` threshold, or below it if ``below`` is set.
    """
    decision = apply_threshold(F.col("probability"), cut, below=below)
    return _write(
        predictions,
        F.when(decision, "True").when(~decision, "False"),
        path,
        single_file,
    )


def _write(
    predictions: DataFrame, value: Column, path: str, single_file: bool
) -> StoredTable:
    """Write predictions keyed by ``id_text`` for requests read from CSV, otherwise ``request_id``.

    Reading the part files in name order preserves row order. ``single_file`` writes all rows in
    one task, so it is intended for outputs that will be opened manually.
    """
    id_column = F.col("id_text" if "id_text" in predictions.columns else "request_id")
    ordered = predictions.orderBy("request_id").select(
        id_column.alias("Id"), value.alias("WnvPresent")
    )
    table = get_prediction_table(predictions.sparkSession, path)
    table.replace(ordered.coalesce(1) if single_file else ordered)
    log.info("wrote %s", *table.folders())
    return table
