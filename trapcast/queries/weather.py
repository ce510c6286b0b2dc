"""Queries that clean and reshape weather data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trapcast.audit import Audit
from trapcast.operators.peers import PeerGroups
from trapcast.plans import quality, weather
from trapcast.plans.fill_errors import compare_fill_methods
from trapcast.schema import CORE_MEASURES, FORECAST_MEASURES, SAME_DAY_MEASURES
from trapcast.sources.tables import read_table, read_tables


def weather_latest(
    spark: SparkSession, data_dir: str, *, audit: Audit | None = None
) -> DataFrame:
    """Return the latest report for each station and day as a typed reading.

    Missing values are never filled from earlier reports. Values that are not plain decimals become
    null, and unknown stations are retained.
    """
    reports = read_table(spark, data_dir, "weather")
    (audit or Audit.lenient(spark)).check_all(
        repeated_station_days=quality.repeated_station_days(reports),
        unreadable_cells=quality.find_unparseable_cells(reports, CORE_MEASURES),
    )
    return weather.get_latest_readings(reports, CORE_MEASURES)


def weather_peer_filled(
    spark: SparkSession, data_dir: str, *, audit: Audit | None = None
) -> DataFrame:
    """Return weather for forecasting, filling missing values and days from district peers.

    Every known station gets a row for each day its district has a report. Each measure is filled
    from the lowest-numbered station with a value. Trace rain is treated as 0.001 inches.
    """
    reports, stations = read_tables(spark, data_dir, "weather", "stations")
    checks = quality.build_feed_checks(reports, stations, FORECAST_MEASURES)
    (audit or Audit.lenient(spark)).check_all(**checks)
    return weather.build_peer_filled_readings(
        reports, PeerGroups(stations), FORECAST_MEASURES
    )


def weather_gap_filled(
    spark: SparkSession, data_dir: str, *, audit: Audit | None = None
) -> DataFrame:
    """Return weather for historical analysis, with missing values imputed.

    Gaps are interpolated within each year, then filled from district peers. No rows are added and
    observed values are unchanged. Trace rain or snow is treated as 0.005 inches.
    """
    reports, stations = read_tables(spark, data_dir, "weather", "stations")
    checks = {
        "incomplete_days": quality.find_incomplete_district_days(reports, stations),
        "unreadable_cells": quality.find_unparseable_cells(reports),
    }
    (audit or Audit.lenient(spark)).check_all(**checks)
    return weather.build_gap_filled_readings(reports, PeerGroups(stations))


def weather_by_district_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each district-day's readings into arrays with one element per station.

    Arrays are ordered by station number. ``reported`` distinguishes a station with no report from
    one whose report has missing values. No values are imputed.
    """
    reports, stations = read_tables(spark, data_dir, "weather", "stations")
    return weather.collect_readings_by_district_day(
        reports, stations, SAME_DAY_MEASURES
    )


def fill_method_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of mean imputation, peer fill and interpolation on observed readings.

    Returns one row per measure and method, including the number of values the method can estimate.
    """
    reports, stations = read_tables(spark, data_dir, "weather", "stations")
    return compare_fill_methods(reports, stations, SAME_DAY_MEASURES)
