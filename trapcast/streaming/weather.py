"""Streaming jobs that maintain weather tables and join trap results to weather reports."""

from __future__ import annotations

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapcast.operators.joins import has_skewed_key, measured_join
from trapcast.operators.latest import keep_latest
from trapcast.operators.nearest import NearestSiteIndex
from trapcast.operators.peers import PeerGroups
from trapcast.plans.observations import attach_same_day_readings
from trapcast.plans.weather import FORECAST_TRACE, parse_reports, with_district
from trapcast.runtime import NARROW_ROWS_PER_TASK, materialize
from trapcast.schema import (
    CORE_MEASURES,
    DISTRICT_DAY_KEY,
    LAGGED_MEASURES,
    SAME_DAY_MEASURES,
    STATION_DAY_KEY,
)
from trapcast.sources.store import ExpiringTable
from trapcast.streaming.job import BatchId, PartitionSpec, PartitionedTable, StreamJob

_deduplicate_reports = partial(keep_latest, keys=STATION_DAY_KEY, position="reading_id")


def build_current_weather_job(
    reports: DataFrame, output: str, layout: PartitionSpec = PartitionSpec()
) -> StreamJob:
    """Build a job that maintains the latest parsed report and the report count per station-day."""
    table = PartitionedTable(
        reports.sparkSession, f"{output}/weather", layout, "station"
    )

    def merge_reports(df: DataFrame) -> DataFrame:
        return df.groupBy(*STATION_DAY_KEY).agg(
            F.expr("max(reading_id) AS reading_id"),
            F.expr("sum(report_count) AS report_count"),
            *[
                F.expr(f"max_by({name}, reading_id) AS {name}")
                for name in CORE_MEASURES
            ],
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        parsed = parse_reports(batch_df, CORE_MEASURES).selectExpr(
            "*", "1L AS report_count"
        )
        table.upsert(parsed, batch_id, merge_reports)

    source = reports.select("reading_id", *STATION_DAY_KEY, *CORE_MEASURES)
    return StreamJob(source, process_batch, table.stored, output)


def build_peer_filled_weather_job(
    reports: DataFrame,
    stations: DataFrame,
    output: str,
    layout: PartitionSpec = PartitionSpec(),
) -> StreamJob:
    """Build a job that imputes missing weather for forecasting from stations in the same district.

    Observed readings are stored separately so that imputed values can be recomputed when a report
    arrives late or a peer station sends a correction. Reports from unknown stations go to
    ``quarantine``.
    """
    spark = reports.sparkSession
    observed_table = PartitionedTable(
        spark, f"{output}/own_readings", layout, "district"
    )
    imputed_table = PartitionedTable(spark, f"{output}/weather", layout, "district")
    quarantine = ExpiringTable(spark, f"{output}/quarantine")
    peers = PeerGroups(stations)
    districts = stations.select("station", "district")
    join_districts = partial(
        measured_join, table=districts, keys=["station"], salt_by="reading_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        quarantine.append(join_districts(batch_df, how="left_anti"), batch_id)
        parsed = parse_reports(batch_df, LAGGED_MEASURES, FORECAST_TRACE)
        row_counts = _upsert_latest_reports(
            observed_table, join_districts(parsed, how="inner"), batch_id
        )
        if peers.fills_in_place:
            readings = imputed_table.in_parts(
                observed_table.read(row_counts), row_counts, *DISTRICT_DAY_KEY
            ).drop("district")
            imputed = peers.fill_days(
                readings, LAGGED_MEASURES, within=imputed_table.part
            )
            imputed_table.write(
                with_district(imputed, F.broadcast(districts)), batch_id
            )
        else:
            imputed = peers.fill_days(
                observed_table.read(row_counts).drop("district"), LAGGED_MEASURES
            )
            imputed_table.replace(with_district(imputed, stations), batch_id)

    return StreamJob(reports, process_batch, imputed_table.stored, output)


def build_weather_join_job(
    results: DataFrame,
    reports: DataFrame,
    stations: DataFrame,
    output: str,
    layout: PartitionSpec = PartitionSpec(),
) -> StreamJob:
    """Build a job that joins each result to its nearest station's latest same-day report.

    Both streams run in one query, so a partition's join is recomputed when either updates it.
    """
    spark = results.sparkSession
    readings_table = PartitionedTable(spark, f"{output}/readings", layout, "station")
    joined_table = PartitionedTable(spark, f"{output}/results", layout, "station")
    station_index = NearestSiteIndex(stations)
    source = results.select(
        "result_id", "obs_date", "latitude", "longitude"
    ).unionByName(
        reports.select("reading_id", *STATION_DAY_KEY, *SAME_DAY_MEASURES),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        new_reports = parse_reports(
            batch_df.filter("reading_id IS NOT NULL"), SAME_DAY_MEASURES
        )
        updated_partitions = _upsert_latest_reports(
            readings_table, new_reports, batch_id
        )

        new_results = batch_df.filter("result_id IS NOT NULL").drop("station")
        station_results = station_index.attach(new_results, "result_id")
        station_results = materialize(
            station_results.select("result_id", *STATION_DAY_KEY)
        )
        station_results, row_counts = joined_table.with_stored(
            station_results, also=updated_partitions
        )
        readings = readings_table.read(row_counts)
        joined = attach_same_day_readings(
            station_results, readings, reading_count=readings.count()
        )
        joined_table.write(
            joined_table.in_parts(joined, row_counts, "result_id"), batch_id
        )

    return StreamJob(source, process_batch, joined_table.stored, output)


def _upsert_latest_reports(
    table: PartitionedTable, reports: DataFrame, batch_id: BatchId
) -> Counter[str]:
    """Upsert the latest report per station-day, in a single shuffle unless the keys are skewed.

    Return the row count of each rewritten partition before deduplication.
    """
    df, row_counts = table.with_stored(reports)
    # Deduplicate skewed keys first so that a heavily resent station-day cannot overload one task.
    if row_counts.total() > NARROW_ROWS_PER_TASK and has_skewed_key(
        df, STATION_DAY_KEY, "reading_id"
    ):
        df = _deduplicate_reports(df)
    repartitioned = table.in_parts(df, row_counts, *STATION_DAY_KEY)
    table.write(
        _deduplicate_reports(repartitioned, keys=(*table.part, *STATION_DAY_KEY)),
        batch_id,
    )
    return row_counts
