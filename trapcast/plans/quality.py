"""Data-quality checks for the weather feed and for categorical values in trap data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapcast.functions.parsing import decimal_sql
from trapcast.operators.checks import (
    find_duplicate_keys,
    summarise_duplicate_versions,
    find_unknown_values,
)
from trapcast.operators.nearest import NearestSiteIndex
from trapcast.operators.unions import union_with_tag
from trapcast.plans.observations import (
    UNSPECIFIED_SPECIES,
    build_trap_name_mapping,
    union_observations,
)
from trapcast.plans.weather import expand_to_stations, with_district
from trapcast.runtime import materialize
from trapcast.schema import (
    DISTRICT_DAY_KEY,
    LABEL_COLUMN,
    MEASURES,
    MISSING_MARKERS,
    STATION_DAY_KEY,
    TRACE_MARKER,
    TRACE_MEASURES,
    WEATHER_CELLS,
)

_VALID_CELL_PATTERN = "|".join([r"-?+[0-9]{1,9}+\.?+[0-9]{0,9}+", *MISSING_MARKERS])


def find_unknown_stations(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Find reporting stations missing from ``stations``, with their row count and date range."""
    first_date = F.min("obs_date").alias("first_date")
    last_date = F.max("obs_date").alias("last_date")
    return find_unknown_values(reports, stations, "station", first_date, last_date)


def repeated_station_days(reports: DataFrame) -> DataFrame:
    """Find station-days with duplicate reports. Only the key columns are read."""
    return find_duplicate_keys(reports, STATION_DAY_KEY)


def classify_duplicate_reports(reports: DataFrame) -> DataFrame:
    """Summarise duplicate station-days; a ``version_count`` of 1 means exact duplicates."""
    return summarise_duplicate_versions(
        reports, STATION_DAY_KEY, WEATHER_CELLS, "reading_id"
    )


def find_incomplete_district_days(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Find district-days that have reports, but not exactly one per station in the district.

    Days are filtered by count first, so station lists are built only for those that fail.
    """
    report_counts = reports.groupBy(*STATION_DAY_KEY).agg(F.count("*").alias("reports"))
    district_sizes = stations.groupBy("district").agg(F.count("*").alias("members"))
    incomplete_days = (
        with_district(report_counts, stations)
        .groupBy(*DISTRICT_DAY_KEY)
        .agg(F.sum("reports").alias("row_count"), F.count("*").alias("reporting"))
        .join(district_sizes, "district")
        .filter("reporting < members OR row_count > reporting")
    )

    def collect_stations_where(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("station"))))

    return (
        expand_to_stations(incomplete_days, stations)
        .join(report_counts, list(STATION_DAY_KEY), "left")
        .groupBy(*DISTRICT_DAY_KEY, "row_count")
        .agg(
            collect_stations_where(F.isnull("reports")).alias("missing_stations"),
            collect_stations_where(F.col("reports") > 1).alias("repeated_stations"),
        )
    )


def _classify_cells(
    reports: DataFrame, measures: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot to one row per report and measure, with its ``text``, ``value`` and ``kind``."""
    trimmed = F.trim("text")
    kind = (
        F.when(F.isnotnull("value"), "number")
        .when(F.isnull("text") | trimmed.isin("", *MISSING_MARKERS), "missing")
        .when(
            (trimmed == TRACE_MARKER) & F.col("measure").isin(*TRACE_MEASURES), "trace"
        )
        .otherwise("unreadable")
    )
    return (
        reports.unpivot(list(id_columns), list(measures), "measure", "text")
        .withColumn("value", F.expr(decimal_sql("text")))
        .withColumn("kind", kind)
    )


def find_unparseable_cells(
    reports: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Find string cells that are not a number, missing marker or trace, and so parse to null.

    A single regex over each report filters out nearly all valid rows; only the rest are unpivoted.
    """
    dtypes = dict(reports.dtypes)
    string_reports = reports.selectExpr(
        "reading_id",
        *STATION_DAY_KEY,
        *[
            f"nvl({name if dtypes[name] == 'string' else 'NULL'}, '') AS {name}"
            for name in measures
        ],
    )
    valid_row_pattern = ";".join(
        f" *+(?:{_VALID_CELL_PATTERN}{f'|{TRACE_MARKER}' if name in TRACE_MEASURES else ''})?+"
        for name in measures
    )
    candidates = string_reports.filter(
        rf"concat_ws(';', {', '.join(measures)}) NOT RLIKE r'\A{valid_row_pattern}\z'"
    )
    cells = _classify_cells(candidates, measures, "reading_id", *STATION_DAY_KEY)
    return cells.filter("kind = 'unreadable'").drop("value", "kind")


def build_feed_checks(
    reports: DataFrame, stations: DataFrame, measures: Sequence[str]
) -> dict[str, DataFrame]:
    """Build the checks that validate a weather feed before forecasting, keyed by check name.

    Both key checks share one count per station-day. It is materialized in compact form: one row
    per duplicate station-day, and one row per station for all its other days.
    """
    report_counts = materialize(
        reports.groupBy(*STATION_DAY_KEY)
        .count()
        .groupBy("station", F.expr("if(count > 1, obs_date, NULL) AS repeated"))
        .agg(
            F.sum("count").alias("row_count"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        )
    )
    by_station = report_counts.groupBy("station").agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    duplicates = report_counts.selectExpr(
        "station", "repeated AS obs_date", "row_count"
    )
    return {
        "unknown_stations": by_station.join(stations, "station", "left_anti"),
        "repeated_station_days": duplicates.filter("obs_date IS NOT NULL"),
        "unreadable_cells": find_unparseable_cells(reports, measures),
    }


def profile_cells(reports: DataFrame) -> DataFrame:
    """Count cells by kind and compute the numeric range for each station and measure."""
    kinds = ("number", "missing", "trace", "unreadable")
    return (
        _classify_cells(reports, MEASURES, "station")
        .groupBy("station", "measure")
        .agg(
            *[
                F.count_if(F.col("kind") == kind).alias(f"{kind}_count")
                for kind in kinds
            ],
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def find_missing_station_days(
    results: DataFrame,
    requests: DataFrame,
    reports: DataFrame,
    stations: DataFrame,
    offsets: Sequence[int],
) -> DataFrame:
    """Find station-days required by features but missing from the feed, with affected row counts.

    Rows are pre-aggregated by station and date before the offsets are exploded.
    """
    observation_counts = (
        NearestSiteIndex(stations)
        .attach(union_observations(results, requests), "row_id")
        .groupBy(*STATION_DAY_KEY)
        .agg(
            F.count_if(F.col("source") == "results").alias("result_rows"),
            F.count_if(F.col("source") == "requests").alias("request_rows"),
        )
    )
    required_days = (
        observation_counts.withColumn("offset", F.explode(F.lit(list(offsets))))
        .groupBy("station", F.date_add("obs_date", "offset").alias("obs_date"))
        .agg(
            F.sum("result_rows").alias("result_rows"),
            F.sum("request_rows").alias("request_rows"),
        )
    )
    reported_days = reports.select(*STATION_DAY_KEY).distinct()
    peer_coverage = with_district(reported_days, stations).select(
        *DISTRICT_DAY_KEY, F.lit(True).alias("peer")
    )
    return (
        with_district(
            required_days.join(reported_days, list(STATION_DAY_KEY), "left_anti"),
            stations,
        )
        .join(peer_coverage.distinct(), list(DISTRICT_DAY_KEY), "left")
        .select(
            "station",
            F.col("obs_date").alias("needed_date"),
            "result_rows",
            "request_rows",
            F.isnotnull("peer").alias("peer_available"),
        )
    )


def find_unlabelled_rows(results: DataFrame) -> DataFrame:
    """Find results excluded from training because their label is neither 0 nor 1."""
    return results.filter(f"({LABEL_COLUMN} IN (0, 1)) IS NOT TRUE").select(
        "result_id", LABEL_COLUMN
    )


def find_species_without_flags(
    observations: DataFrame, species_flags: DataFrame
) -> DataFrame:
    """Find species, including null, that are missing from the static ``species_flags`` lookup."""
    unknown_species = find_unknown_values(observations, species_flags, "species")
    return unknown_species.withColumnRenamed("species", "category")


def find_categories_without_code(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Find requested species and traps that dictionaries fitted on the results cannot encode."""
    unknown_species = find_unknown_values(requests, results, "species")
    unknown_species = unknown_species.filter(
        ~F.col("species").eqNullSafe(UNSPECIFIED_SPECIES)
    )
    unknown_traps = (
        build_trap_name_mapping(requests, results)
        .filter("NOT known")
        .select("trap", "request_count")
    )
    return union_with_tag(
        "check_name",
        {
            "request_species_code": unknown_species.toDF("category", "row_count"),
            "request_trap_code": unknown_traps.toDF("category", "row_count"),
        },
    )


def find_categories_without_flags(
    results: DataFrame, requests: DataFrame, species_flags: DataFrame
) -> DataFrame:
    """Find species in the results and in the requests that are missing from ``species_flags``."""
    return union_with_tag(
        "check_name",
        {
            "result_flags": find_species_without_flags(results, species_flags),
            "request_flags": find_species_without_flags(requests, species_flags),
        },
    )
