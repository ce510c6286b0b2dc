"""Data-quality checks. Each returns its findings; pass a strict audit to fail on any finding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trapcast.audit import Audit
from trapcast.operators.unions import union_with_tag
from trapcast.plans import quality
from trapcast.plans.dataset import Dataset
from trapcast.plans.features import CENTERED_OFFSETS
from trapcast.runtime import materialize
from trapcast.sources.tables import read_table, read_tables


def check_unknown_stations(
    spark: SparkSession, data_dir: str, *, audit: Audit | None = None
) -> DataFrame:
    """Find stations that appear in weather reports or updates but not in the stations table.

    Returns one row per feed and station, with its report count and first and last date. Feature
    building ignores these reports, so a new station missing from the table would go unnoticed.
    """
    stations = read_table(spark, data_dir, "stations")
    by_source = {
        source: quality.find_unknown_stations(
            read_table(spark, data_dir, source), stations
        )
        for source in ("weather", "weather_updates")
    }
    findings = union_with_tag("source", by_source)
    return (audit or Audit.lenient(spark)).check("unknown_stations", findings)


def check_duplicate_readings(
    spark: SparkSession, data_dir: str, *, audit: Audit | None = None
) -> DataFrame:
    """Find duplicate station-days, distinguishing exact duplicates from conflicting versions.

    Versions are compared as exact strings across all 20 cells. Arrival order matters only for
    conflicting versions.
    """
    findings = quality.classify_duplicate_reports(
        read_table(spark, data_dir, "weather")
    )
    return (audit or Audit.lenient(spark)).check("repeated_station_days", findings)


def check_complete_days(
    spark: SparkSession, data_dir: str, *, audit: Audit | None = None
) -> DataFrame:
    """Find district-days that have reports, but not exactly one per station in the district.

    Each row lists the day's missing and duplicate stations. Days with no reports from the whole
    district are not flagged here; see :func:`check_weather_coverage`.
    """
    reports, stations = read_tables(spark, data_dir, "weather", "stations")
    findings = quality.find_incomplete_district_days(reports, stations)
    return (audit or Audit.lenient(spark)).check("incomplete_days", findings)


def check_weather_cells(
    spark: SparkSession, data_dir: str, *, audit: Audit | None = None
) -> DataFrame:
    """Count each station's cells by kind, and quarantine unparseable cells through the audit.

    Returns one row per station and measure, over all reports including duplicates: the numeric
    range, and counts of numbers, missing markers, traces and unparseable text.
    """
    reports = read_table(spark, data_dir, "weather")
    audit = audit or Audit.lenient(spark)
    with audit.checking(unreadable_cells=quality.find_unparseable_cells(reports)):
        return materialize(quality.profile_cells(reports))


def check_weather_coverage(
    spark: SparkSession, data_dir: str, *, audit: Audit | None = None
) -> DataFrame:
    """Find station-days within a week of a result or request that are missing from the feed.

    Each row counts the affected results and requests, and flags whether another station in the
    district is available for peer filling.
    """
    dataset = Dataset.from_folder(spark, data_dir)
    findings = quality.find_missing_station_days(
        dataset.results,
        dataset.requests,
        dataset.weather,
        dataset.stations,
        CENTERED_OFFSETS,
    )
    return (audit or Audit.lenient(spark)).check("uncovered_days", findings)


def check_unknown_categories(
    spark: SparkSession, data_dir: str, *, audit: Audit | None = None
) -> DataFrame:
    """Find species and traps that cannot be encoded, to catch them before a long-running job.

    Species are checked against the static flags lookup, and requests also against the codes that
    would be fitted on the results. Strings are compared exactly; a null species is always flagged.
    """
    dataset = Dataset.from_folder(spark, data_dir)
    missing_flags = quality.find_categories_without_flags(
        dataset.results, dataset.requests, dataset.species_flags
    )
    findings = missing_flags.unionByName(
        quality.find_categories_without_code(dataset.requests, dataset.results)
    )
    return (audit or Audit.lenient(spark)).check("unknown_categories", findings)
