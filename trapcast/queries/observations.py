"""Queries that enrich, combine and summarise trap results and requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapcast.functions import dates
from trapcast.operators.encoding import label_rates
from trapcast.plans import observations
from trapcast.plans.dataset import Dataset
from trapcast.plans.features import ENCODED_COLUMNS
from trapcast.plans.weather import get_latest_readings, build_peer_filled_readings
from trapcast.schema import LABEL_COLUMN, LAGGED_MEASURES, SAME_DAY_MEASURES
from trapcast.sources.tables import read_table, read_tables


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each result's nearest station by squared distance in raw degrees.

    Ties go to the lowest station number. Results without finite coordinates are kept with nulls.
    """
    dataset = Dataset.from_folder(spark, data_dir)
    return dataset.locate(dataset.results).select(
        "result_id", "station", "squared_distance"
    )


def same_day_weather(
    spark: SparkSession, data_dir: str, *, on_missing: observations.OnMissing = "keep"
) -> DataFrame:
    """Join each result to its nearest station's same-day reading, without gap filling.

    ``has_reading`` is false if the station has no report for that day; ``on_missing`` controls
    whether such rows are kept, dropped, or fail the job.
    """
    dataset = Dataset.from_folder(spark, data_dir)
    readings = get_latest_readings(
        dataset.weather_around(dataset.results, [0]), SAME_DAY_MEASURES
    )
    results_with_station = dataset.locate(dataset.results)
    joined = observations.attach_same_day_readings(
        results_with_station, readings, on_missing=on_missing
    )
    return joined.select("result_id", "station", "has_reading", *SAME_DAY_MEASURES)


def chosen_lag_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    lags: Sequence[int] = (1, 3, 7, 14),
    measures: Sequence[str] = LAGGED_MEASURES,
) -> DataFrame:
    """Join each result to its station's peer-filled weather at the given lags.

    Each lag produces one array of the measures, all null if that day is missing. Lags count
    calendar days, not rows.
    """
    dataset = Dataset.from_folder(spark, data_dir)
    results_with_station = dataset.locate(dataset.results).select(
        "result_id", "station", "obs_date"
    )
    readings = build_peer_filled_readings(dataset.weather, dataset.peers, measures)
    return observations.attach_lagged_readings(
        results_with_station, readings, lags, measures
    ).drop("obs_date")


def merge_split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate batches by date, species and trap into one row per catch.

    Counts are summed, and a catch is positive if any batch is. It takes the id and coordinates of
    its first batch.
    """
    return observations.aggregate_catches(read_table(spark, data_dir, "trap_results"))


def canonical_trap_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each requested trap to its canonical name and flag whether it is in the training data.

    A satellite trap such as ``T002A`` maps to its parent, and ``T234`` maps to ``T235``.
    """
    requests, results = read_tables(spark, data_dir, "trap_requests", "trap_results")
    return observations.build_trap_name_mapping(requests, results)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's calendar features and the week-based day number used by older models."""
    date = F.col("obs_date")
    date_parts = dates.calendar_parts(date) | {
        "week_based_day": dates.week_based_day(date)
    }
    results = read_table(spark, data_dir, "trap_results")
    return results.withColumns(date_parts).select("result_id", *date_parts)


def stack_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the modelling columns of results and requests.

    Ids are unique only within a ``source``. Requests get a count of 1 and a null label.
    """
    return observations.union_observations(
        *read_tables(spark, data_dir, "trap_results", "trap_requests")
    )


def positives_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the batch count, positive count and positive rate per species and per trap.

    The rate covers labelled batches only, and is null if there are none. Rows with a null species
    count only towards their trap.
    """
    rates = label_rates(
        read_table(spark, data_dir, "trap_results"), ENCODED_COLUMNS, LABEL_COLUMN
    )
    return rates.withColumnsRenamed(
        {"dictionary": "group_kind", "category": "group_value"}
    )


def district_week_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly surveillance table: catches, positives, mosquitos and weather per district.

    Split batches count as one catch. Weeks start on Monday, and the weather averages weight each
    catch equally.
    """
    tables = read_tables(spark, data_dir, "trap_results", "weather", "stations")
    return observations.summarise_by_district_week(*tables)


def season_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per calendar year, to show which years can be used as folds or scored."""
    tables = read_tables(spark, data_dir, "trap_results", "trap_requests", "weather")
    return observations.count_rows_by_year(*tables)
