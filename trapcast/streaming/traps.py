"""Streaming ingestion, aggregation and scoring of trap data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapcast.functions.dates import week_start
from trapcast.functions.numeric import apply_threshold
from trapcast.models.linear import LinearModel
from trapcast.operators.day_offsets import offset_date_filter
from trapcast.operators.nearest import NearestSiteIndex
from trapcast.plans.features import LAGGED_OFFSETS, add_lagged_features
from trapcast.plans.observations import as_partial_catches, combine_catches
from trapcast.runtime import run_concurrently
from trapcast.schema import LABEL_COLUMN
from trapcast.sources.csv_layouts import HEADER_PARSERS
from trapcast.sources.csv_lines import add_line_numbers
from trapcast.sources.store import ExpiringTable
from trapcast.streaming.job import BatchId, PartitionSpec, PartitionedTable, StreamJob


def ingest_result_files(lines: DataFrame, output: str) -> StreamJob:
    """Load result files into ``results`` and ``quarantine``, with a ``ledger`` row per file."""
    spark = lines.sparkSession
    results, quarantine, ledger = (
        ExpiringTable(spark, f"{output}/{name}")
        for name in ("results", "quarantine", "ledger")
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        numbered_lines = add_line_numbers(batch_df)
        parsed = HEADER_PARSERS.results(numbered_lines).stored()
        run_concurrently(
            spark,
            [
                lambda: results.append(parsed.accepted, batch_id),
                lambda: quarantine.append(parsed.rejected, batch_id),
            ],
        )
        # Write the ledger last so that it never lists a file whose rows are not yet committed.
        ledger.append(_build_ledger_rows(batch_df, parsed.lines), batch_id)

    return StreamJob(lines, process_batch, ledger, output)


def _build_ledger_rows(lines: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    totals = parsed_lines.groupBy("file_name").agg(
        F.expr("count_if(reason IS NULL) AS accepted_lines"),
        F.expr("count(reason) AS rejected_lines"),
        F.expr(f"count_if(reason IS NULL AND {LABEL_COLUMN} = 1) AS positives"),
        F.expr("sum(num_mosquitos) FILTER (WHERE reason IS NULL) AS num_mosquitos"),
    )
    return (
        lines.select("file_name").distinct().join(totals, "file_name", "left").fillna(0)
    )


def build_catch_totals_job(
    results: DataFrame, output: str, layout: PartitionSpec = PartitionSpec()
) -> StreamJob:
    """Build a job that aggregates partial results into one row per catch as they arrive."""
    table = PartitionedTable(results.sparkSession, f"{output}/catches", layout, "trap")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.upsert(batch_df, batch_id, combine_catches)

    return StreamJob(as_partial_catches(results), process_batch, table.stored, output)


def build_weekly_positives_job(
    results: DataFrame, output: str, layout: PartitionSpec = PartitionSpec()
) -> StreamJob:
    """Build a job that counts results, positives and mosquitos per trap and observation week."""
    table = PartitionedTable(
        results.sparkSession, f"{output}/weeks", layout, "trap", date="week_start"
    )
    partial_totals = results.withColumn(
        "week_start", week_start(F.col("obs_date"))
    ).selectExpr(
        "trap",
        "week_start",
        "1L AS row_count",
        f"if({LABEL_COLUMN} IN (0, 1), 1L, 0L) AS labelled",
        f"if({LABEL_COLUMN} = 1, 1L, 0L) AS positives",
        "coalesce(num_mosquitos, 0L) AS num_mosquitos",
        f"if({LABEL_COLUMN} = 1, obs_date, NULL) AS first_positive",
    )

    def merge_totals(df: DataFrame) -> DataFrame:
        sum_cols = ("row_count", "labelled", "positives", "num_mosquitos")
        return df.groupBy("trap", "week_start").agg(
            *[F.expr(f"sum({name}) AS {name}") for name in sum_cols],
            F.expr("min(first_positive) AS first_positive"),
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.upsert(batch_df, batch_id, merge_totals)

    return StreamJob(partial_totals, process_batch, table.stored, output)


def build_request_scoring_job(
    requests: DataFrame,
    readings: DataFrame,
    stations: DataFrame,
    species_flags: DataFrame,
    model: LinearModel,
    output: str,
) -> StreamJob:
    """Build a job that appends a prediction for each incoming request.

    ``readings`` is stored peer-filled weather. Each micro-batch reads only the dates needed for
    its lagged features.
    """
    predictions = ExpiringTable(requests.sparkSession, f"{output}/predictions")
    station_index = NearestSiteIndex(stations)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        batch_readings = readings.filter(offset_date_filter(batch_df, LAGGED_OFFSETS))
        features = add_lagged_features(
            station_index.attach(batch_df, "request_id"), batch_readings, species_flags
        )
        scored = model.score(features).select("request_id", "station", "probability")
        predictions.append(
            scored.withColumn("predicted", apply_threshold(F.col("probability"))),
            batch_id,
        )

    source = requests.select(
        "request_id", "obs_date", "species", "latitude", "longitude"
    )
    return StreamJob(source, process_batch, predictions, output)
