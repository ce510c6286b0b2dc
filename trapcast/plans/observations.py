"""Normalize, aggregate and enrich trap results and scoring requests with nearest-station weather."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapcast.functions.dates import week_start
from trapcast.functions.names import canonical_name
from trapcast.functions.numeric import is_labelled, sum_or_zero
from trapcast.operators.day_offsets import attach_day_offsets, offset_date_filter
from trapcast.operators.joins import lookup_join, measured_join
from trapcast.operators.nearest import NearestSiteIndex
from trapcast.operators.peers import PeerGroups
from trapcast.operators.unions import union_with_tag
from trapcast.plans.weather import build_peer_filled_readings, with_district
from trapcast.schema import LABEL_COLUMN, SAME_DAY_MEASURES, STATION_DAY_KEY

CATCH_KEY = ("obs_date", "species", "trap")

# A satellite trap's name is its parent's name plus one of these suffixes. One trap has no
# training history, so it is aliased to its neighbour for scoring.
SATELLITE_SUFFIXES = ("A", "B", "C")
TRAP_ALIASES = {"T234": "T235"}

# The species that appears only in requests, and the default batch size for a request.
UNSPECIFIED_SPECIES = "UNSPECIFIED CULEX"
DEFAULT_MOSQUITO_COUNT = 1

_ID_COLUMNS = ("result_id", "request_id", "row_id")

OnMissing = Literal["keep", "drop", "fail"]


def filter_labelled(results: DataFrame) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return results.filter(is_labelled(LABEL_COLUMN))


def find_id_column(observations: DataFrame) -> str | None:
    """Return the name of the id column, or None if there is none."""
    id_columns = [name for name in _ID_COLUMNS if name in observations.columns]
    return id_columns[0] if id_columns else None


def with_default_count(observations: DataFrame) -> DataFrame:
    """Add ``num_mosquitos`` with the default count if the column is missing."""
    if "num_mosquitos" in observations.columns:
        return observations
    return observations.withColumn("num_mosquitos", F.lit(DEFAULT_MOSQUITO_COUNT))


def canonical_trap(trap: Column) -> Column:
    """Return the canonical name used to look up a request's trap in the training data."""
    return canonical_name(trap, SATELLITE_SUFFIXES, TRAP_ALIASES)


def with_canonical_traps(requests: DataFrame) -> DataFrame:
    """Replace each request's ``trap`` with its canonical name."""
    return requests.withColumn("trap", canonical_trap(F.col("trap")))


def build_trap_name_mapping(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Map each requested trap to its canonical name and flag whether the results contain it."""
    known_traps = results.select(
        F.col("trap").alias("canonical_trap"), F.lit(True).alias("known")
    )
    return (
        requests.groupBy("trap")
        .agg(F.count("*").alias("request_count"))
        .withColumn("canonical_trap", canonical_trap(F.col("trap")))
        .join(known_traps.distinct(), "canonical_trap", "left")
        .select(
            "trap",
            "canonical_trap",
            "request_count",
            F.isnotnull("known").alias("known"),
        )
    )


def union_observations(results: DataFrame, requests: DataFrame) -> DataFrame:
    """Union the modelling columns of results and requests, tagging each row with its ``source``."""
    common_columns = (
        *CATCH_KEY,
        "latitude",
        "longitude",
        "address_accuracy",
        "num_mosquitos",
    )
    by_source = {
        "results": results.selectExpr(
            "result_id AS row_id", *common_columns, LABEL_COLUMN
        ),
        "requests": with_default_count(requests).selectExpr(
            "request_id AS row_id", *common_columns
        ),
    }
    return union_with_tag("source", by_source)


def as_partial_catches(results: DataFrame) -> DataFrame:
    """Convert each batch to a partial catch aggregate for :func:`combine_catches`."""
    return results.select(
        "result_id",
        *CATCH_KEY,
        "latitude",
        "longitude",
        F.lit(1).cast("bigint").alias("batch_count"),
        F.col("num_mosquitos").cast("bigint"),
        LABEL_COLUMN,
    )


def combine_catches(parts: DataFrame) -> DataFrame:
    """Aggregate partial catches by date, species and trap. The output can be re-aggregated.

    A catch takes the id and coordinates of its first batch, and is positive if any batch is.
    """
    combined = parts.groupBy(*CATCH_KEY).agg(
        F.min("result_id").alias("result_id"),
        F.min_by("latitude", "result_id").alias("latitude"),
        F.min_by("longitude", "result_id").alias("longitude"),
        F.sum("batch_count").alias("batch_count"),
        F.sum("num_mosquitos").alias("num_mosquitos"),
        F.max(LABEL_COLUMN).alias(LABEL_COLUMN),
    )
    return combined.select(*parts.columns)


def aggregate_catches(results: DataFrame) -> DataFrame:
    """Aggregate to one row per catch; the laboratory splits catches into batches of at most 50."""
    return combine_catches(as_partial_catches(results))


def attach_district(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the ``district`` of each row's station, or null if the row has no station."""
    districts = stations.select("station", "district")
    return measured_join(
        observations, districts, ["station"], salt_by=find_id_column(observations)
    )


def attach_same_day_readings(
    observations: DataFrame,
    readings: DataFrame,
    measures: Sequence[str] = SAME_DAY_MEASURES,
    on_missing: OnMissing = "keep",
    *,
    reading_count: int = 0,
) -> DataFrame:
    """Join readings on station and date, adding the measures and a ``has_reading`` flag.

    ``on_missing`` controls whether unmatched rows are kept with nulls, dropped, or fail the job.
    ``reading_count`` is an optional hint used only to size the join's tasks.
    """
    if on_missing not in get_args(OnMissing):
        raise ValueError(
            f"on_missing must be one of {get_args(OnMissing)}, not {on_missing!r}"
        )
    lookup = readings.select(
        *STATION_DAY_KEY, F.lit(True).alias("has_reading"), *measures
    )
    id_column = find_id_column(observations)
    joined = lookup_join(
        observations,
        lookup,
        STATION_DAY_KEY,
        salt_by=id_column,
        table_rows=reading_count,
    )
    joined = joined.fillna({"has_reading": False})
    if on_missing == "drop":
        return joined.filter("has_reading")
    if on_missing == "fail":
        message = F.format_string(
            "no reading for station %s on %s",
            "station",
            F.col("obs_date").cast("string"),
        )
        return joined.filter(F.assert_true("has_reading", message).isNull())
    return joined


def attach_lagged_readings(
    observations: DataFrame,
    readings: DataFrame,
    lags: Sequence[int],
    measures: Sequence[str],
) -> DataFrame:
    """Add a ``lag_N`` array of the measures from N days earlier for each lag.

    A negative lag produces ``lead_N``. A missing day produces an array of nulls.
    """
    offsets = [-lag for lag in lags]
    lag_columns = [f"lag_{lag}" if lag >= 0 else f"lead_{-lag}" for lag in lags]
    pruned_readings = readings.filter(offset_date_filter(observations, offsets))
    joined = attach_day_offsets(
        observations,
        pruned_readings,
        offsets,
        measures,
        salt_by=find_id_column(observations),
    )
    return joined.selectExpr(
        *observations.columns,
        *[f"days[{index}] AS {name}" for index, name in enumerate(lag_columns)],
    )


def summarise_by_district_week(
    results: DataFrame, reports: DataFrame, stations: DataFrame
) -> DataFrame:
    """Aggregate catches, positives, mosquito counts and catch-day weather by district and week."""
    measures = ("tavg", "precip_total")
    catches = (
        NearestSiteIndex(stations)
        .attach(aggregate_catches(results), "result_id")
        .drop("result_id")
    )
    pruned_reports = reports.filter(offset_date_filter(results, [0]))
    readings = build_peer_filled_readings(
        pruned_reports, PeerGroups(stations), measures
    )
    return (
        with_district(attach_same_day_readings(catches, readings, measures), stations)
        .groupBy("district", week_start(F.col("obs_date")).alias("week_start"))
        .agg(
            F.count("*").alias("catch_count"),
            F.count_distinct("trap").alias("trap_count"),
            F.count_if(F.col(LABEL_COLUMN) == 1).alias("positive_catches"),
            sum_or_zero("num_mosquitos").alias("num_mosquitos"),
            F.avg("tavg").alias("mean_tavg"),
            F.avg("precip_total").alias("mean_precip"),
        )
    )


def count_rows_by_year(
    results: DataFrame, requests: DataFrame, reports: DataFrame
) -> DataFrame:
    """Count results, positives, negatives, requests and weather reports for each year with data."""
    by_source = {
        "results": results.select("obs_date", LABEL_COLUMN),
        "requests": requests.select("obs_date"),
        "weather": reports.select("obs_date"),
    }
    return (
        union_with_tag("source", by_source)
        .groupBy(F.year("obs_date").alias("obs_year"))
        .agg(
            F.expr("count_if(source = 'results') AS result_rows"),
            F.expr(f"count_if({LABEL_COLUMN} = 1) AS positives"),
            F.expr(f"count_if({LABEL_COLUMN} = 0) AS negatives"),
            F.expr("count_if(source = 'requests') AS request_rows"),
            F.expr("count_if(source = 'weather') AS weather_rows"),
        )
    )
