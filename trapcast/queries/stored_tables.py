"""Stored tables that are created at ``output`` on first use and updated on later runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trapcast.audit import Audit
from trapcast.jobs import maintenance
from trapcast.plans.dataset import Dataset
from trapcast.plans.features import summarise_features_by_year
from trapcast.plans.observations import CATCH_KEY
from trapcast.runtime import new_shared_path
from trapcast.schema import LABEL_COLUMN
from trapcast.sources.csv_records import LINE_KEY
from trapcast.sources.tables import read_table, read_tables


def append_new_results(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    audit: Audit | None = None,
) -> DataFrame:
    """Idempotently append a season's CSV lines to the results table and return the table.

    New rows record their source file and line number, and continue the id sequence in that order.
    Rows are not deduplicated by value, because batches from the same catch can be identical.
    """
    results, lines = read_tables(spark, data_dir, "trap_results", "results_csv")
    table = maintenance.open_results_table(
        results, output or new_shared_path(spark, "results")
    )
    maintenance.append_result_lines(table, lines, audit or Audit(f"{table.path}/audit"))
    return table.read().select(
        "result_id",
        *CATCH_KEY,
        "latitude",
        "longitude",
        "num_mosquitos",
        LABEL_COLUMN,
        *LINE_KEY,
    )


def weather_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert revised and backfilled reports into the weather table and return the table.

    An update replaces the entire row for its station-day. ``outcome`` indicates whether a row was
    kept, inserted, confirmed or revised.
    """
    reports, updates = read_tables(spark, data_dir, "weather", "weather_updates")
    table = maintenance.open_weather_table(
        reports, output or new_shared_path(spark, "weather")
    )
    return maintenance.merge_weather_updates(table, updates)


def refresh_lagged_features(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Refresh the stored lagged features from weather updates and return the changed rows.

    A revision affects catches up to seven days later, including at peer stations filled from the
    revised value. The merged weather is stored alongside the features, so the table matches a full
    rebuild after any number of incremental updates.
    """
    dataset = Dataset.from_folder(spark, data_dir)
    updates = read_table(spark, data_dir, "weather_updates")
    table = maintenance.open_lagged_table(
        dataset, output or new_shared_path(spark, "lagged")
    )
    weather_table = maintenance.open_weather_table(
        dataset.weather, f"{table.path}/weather"
    )
    changed_rows = maintenance.refresh_lagged_table(
        table, weather_table, dataset.stations, updates
    )
    return changed_rows.select("result_id", "features", "changed_entries")


def feature_store_by_year(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the 267-feature training table partitioned by year and return a per-year summary.

    The summary is computed from the written files: row and label counts, null entries and each
    feature's mean.
    """
    dataset = Dataset.from_folder(spark, data_dir)
    table = maintenance.store_centered_features(
        dataset, output or new_shared_path(spark, "centered")
    )
    return summarise_features_by_year(table.read())
