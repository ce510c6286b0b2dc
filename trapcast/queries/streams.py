"""Streaming jobs backfilled from a data folder. Each returns its final output table.

A job stores its tables, checkpoint and landing files under ``output``. Rerunning it with the same
``output`` resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trapcast.jobs.scoring import load_lagged_model
from trapcast.plans.dataset import Dataset
from trapcast.plans.features import LAGGED_OFFSETS
from trapcast.plans.weather import build_peer_filled_readings
from trapcast.runtime import (
    run_concurrently,
    new_shared_path,
    materialize,
    short_lived_scratch,
)
from trapcast.schema import (
    CORE_MEASURES,
    LAGGED_MEASURES,
    SAME_DAY_MEASURES,
    WEATHER_CELLS,
)
from trapcast.sources.tables import read_table, table_path
from trapcast.streaming import traps, weather
from trapcast.streaming.job import PartitionSpec
from trapcast.streaming.replay import replay_files, replay_table

_FEED_ROWS_PER_BUCKET = 50_000_000

_ADDRESS_COLUMNS = (
    "address",
    "block_no",
    "street",
    "address_number_and_street",
    "address_accuracy",
)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest result files from a landing folder and return the per-file ingestion log.

    Accepted and rejected counts sum to each file's line count, excluding the header.
    """
    output = output or new_shared_path(spark, "ingest")
    lines = read_table(spark, data_dir, "results_csv")
    ingest = partial(traps.ingest_result_files, output=output)
    return replay_files(lines, f"{output}/landing", ingest).result()


def stream_weather_latest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain the current-weather table from a feed with late, duplicate and corrected reports.

    The report with the highest ``reading_id`` is kept, regardless of arrival order.
    """
    output = output or new_shared_path(spark, "weather")
    reports = _replay_reports(spark, data_dir, output, CORE_MEASURES)
    job = weather.build_current_weather_job(
        reports, output, _choose_partition_spec(spark, data_dir, "weather")
    )
    return job.catch_up().result()


def stream_weather_peer_filled(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain forecasting weather, replacing peer-filled values as a station's own reports arrive.

    Reports from unknown stations are written to ``quarantine`` with all their fields.
    """
    output = output or new_shared_path(spark, "weather")
    reports = _replay_reports(spark, data_dir, output, WEATHER_CELLS)
    stations = read_table(spark, data_dir, "stations")
    partition_spec = _choose_partition_spec(spark, data_dir, "weather")
    job = weather.build_peer_filled_weather_job(
        reports, stations, output, partition_spec
    )
    return job.catch_up().result().drop("district")


def stream_same_day_weather(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Join the results stream to the weather stream, regardless of which side arrives first.

    Each result is written immediately and updated when a weather report or correction arrives.
    """
    output = output or new_shared_path(spark, "results")
    results, reports, partition_spec = run_concurrently(
        spark,
        [
            lambda: _replay_observations(spark, data_dir, output, "trap_results"),
            lambda: _replay_reports(spark, data_dir, output, SAME_DAY_MEASURES),
            lambda: _choose_partition_spec(spark, data_dir, "trap_results"),
        ],
    )
    stations = read_table(spark, data_dir, "stations")
    job = weather.build_weather_join_job(
        results, reports, stations, output, partition_spec
    )
    return (
        job.catch_up()
        .result()
        .select("result_id", "station", "has_reading", *SAME_DAY_MEASURES)
    )


def stream_merge_catches(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain per-catch totals as laboratory results arrive for each batch of a catch."""
    output = output or new_shared_path(spark, "catches")
    results = _replay_observations(spark, data_dir, output, "trap_results")
    job = traps.build_catch_totals_job(
        results, output, _choose_partition_spec(spark, data_dir, "trap_results")
    )
    return job.catch_up().result().drop("latitude", "longitude")


def stream_weekly_positives(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain counts of positive batches per trap and week as results arrive.

    Weeks start on Monday and are based on the catch date, however late the result arrives.
    """
    output = output or new_shared_path(spark, "weeks")
    results = _replay_observations(spark, data_dir, output, "trap_results")
    job = traps.build_weekly_positives_job(
        results, output, _choose_partition_spec(spark, data_dir, "trap_results")
    )
    return job.catch_up().result()


def stream_score_requests(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Score requests as they arrive, using stored weather and the saved model."""
    output = output or new_shared_path(spark, "scores")
    dataset = Dataset.from_folder(spark, data_dir)
    reports = dataset.weather_around(dataset.requests, LAGGED_OFFSETS)
    with short_lived_scratch(spark):
        requests, readings, model = run_concurrently(
            spark,
            [
                lambda: _replay_observations(spark, data_dir, output, "trap_requests"),
                lambda: materialize(
                    build_peer_filled_readings(reports, dataset.peers, LAGGED_MEASURES)
                ),
                lambda: load_lagged_model(spark, table_path(data_dir, "model_terms")),
            ],
        )
        lookup_tables = (dataset.stations, dataset.species_flags)
        return (
            traps.build_request_scoring_job(
                requests, readings, *lookup_tables, model, output
            )
            .catch_up()
            .result()
        )


def _replay_reports(
    spark: SparkSession, data_dir: str, output: str, cells: Sequence[str]
) -> DataFrame:
    unused_columns = set(WEATHER_CELLS) - set(cells)
    return replay_table(spark, data_dir, "weather", f"{output}/landing", unused_columns)


def _replay_observations(
    spark: SparkSession, data_dir: str, output: str, table: str
) -> DataFrame:
    return replay_table(spark, data_dir, table, f"{output}/landing", _ADDRESS_COLUMNS)


def _choose_partition_spec(
    spark: SparkSession, data_dir: str, feed: str
) -> PartitionSpec:
    """Partition by month, since backfill batches span seasons. Bucket count scales with feed size."""
    return PartitionSpec(
        "month", read_table(spark, data_dir, feed).count() // _FEED_ROWS_PER_BUCKET + 1
    )
