"""Parse, deduplicate and optionally gap-fill weather reports into one reading per station-day."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapcast.functions.numeric import finite_sql
from trapcast.functions.parsing import decimal_sql
from trapcast.operators.day_offsets import SiteDayPrefilter, Span, date_span_filter
from trapcast.operators.fill import interpolate
from trapcast.operators.joins import (
    fits_broadcast,
    has_skewed_key,
    lookup_join,
    measured_join,
)
from trapcast.operators.latest import keep_latest
from trapcast.operators.peers import PeerGroups
from trapcast.runtime import repartition_by_row_count, materialize
from trapcast.schema import (
    DISTRICT_DAY_KEY,
    MEASURES,
    STATION_DAY_KEY,
    TRACE_MARKER,
    TRACE_MEASURES,
    WEATHER_CELLS,
)

# Window partition key for interpolation; each partition has at most 366 rows.
STATION_YEAR_KEY = ("station", "obs_year")


@dataclass(frozen=True)
class TraceRule:
    """Parsing rule for trace markers: the amount in inches, applicable measures and regex."""

    amount: float
    measures: tuple[str, ...]
    spelling: str


FORECAST_TRACE = TraceRule(0.001, ("precip_total",), rf"\A *{TRACE_MARKER} *\z")
RETROSPECTIVE_TRACE = TraceRule(0.005, TRACE_MEASURES, rf"\A  {TRACE_MARKER}\z")


def parse_reports(
    reports: DataFrame, measures: Sequence[str], trace_rule: TraceRule | None = None
) -> DataFrame:
    """Parse each report's measures to doubles; missing markers and unparseable text become null.

    A measure column may be a string or, after a typed CSV load, already numeric.
    """
    dtypes = dict(reports.dtypes)

    def build_parse_expr(name: str) -> str:
        if dtypes[name] != "string":
            return f"{finite_sql(name)} AS {name}"
        if trace_rule and name in trace_rule.measures:
            trace_expr = f"if({name} RLIKE r'{trace_rule.spelling}', double({trace_rule.amount}), NULL)"
            return f"coalesce({decimal_sql(name)}, {trace_expr}) AS {name}"
        return f"{decimal_sql(name)} AS {name}"

    key_columns = [name for name in (*STATION_DAY_KEY, "reading_id") if name in dtypes]
    return reports.selectExpr(*key_columns, *map(build_parse_expr, measures))


def get_latest_readings(
    reports: DataFrame, measures: Sequence[str], trace_rule: TraceRule | None = None
) -> DataFrame:
    """Parse the latest report per station-day. Its nulls are not filled from earlier reports."""
    return parse_reports(
        keep_latest(reports, STATION_DAY_KEY, "reading_id"), measures, trace_rule
    )


def get_latest_reports(reports: DataFrame, position: str = "reading_id") -> DataFrame:
    """Return the latest report per station-day, with its 20 cells as raw strings."""
    return keep_latest(reports, STATION_DAY_KEY, position).selectExpr(
        *STATION_DAY_KEY, *WEATHER_CELLS
    )


def build_peer_filled_readings(
    reports: DataFrame, peers: PeerGroups, measures: Sequence[str]
) -> DataFrame:
    """Build readings for forecasting, filling nulls and missing days from the same district-day."""
    return peers.fill_days(
        get_latest_readings(reports, measures, FORECAST_TRACE), measures
    )


def build_gap_filled_readings(
    reports: DataFrame,
    peers: PeerGroups,
    date_spans: Sequence[Span] | None = None,
    *,
    keep_district: bool = False,
) -> DataFrame:
    """Build retrospective readings: interpolate within each year, then fill from district peers.

    Rain and snow do not change smoothly from day to day, so they are not interpolated.
    Interpolation leaks future values, so do not use this table for forecasting. ``date_spans``
    limits the output to those date ranges and skips years with no report in any of them.
    With ``keep_district``, readings that end up partitioned by ``district`` keep that column.
    """
    in_spans = F.lit(True)
    if date_spans is not None:
        reports = reports.filter(date_span_filter(date_spans, whole_years=True))
        in_spans = date_span_filter(date_spans)
    year_stats = (
        reports.groupBy(F.year("obs_date"))
        .agg(F.count("*"), F.bool_or(in_spans))
        .collect()
    )
    counts_by_year = {
        year: row_count for year, row_count, is_required in year_stats if is_required
    }
    if len(counts_by_year) < len(year_stats):
        reports = reports.filter(F.year("obs_date").isin(list(counts_by_year)))
    # If resent reports skew a station-year, deduplicate before shuffling it into a single task.
    if has_skewed_key(reports, ("station", "year(obs_date)"), "reading_id"):
        reports = keep_latest(reports, STATION_DAY_KEY, "reading_id")
    parsed = parse_reports(reports, MEASURES, RETROSPECTIVE_TRACE)
    parsed = parsed.withColumn("obs_year", F.year("obs_date"))
    # Deduplication and interpolation share one shuffle. When partitioning by district, peer
    # filling reuses it too.
    if peers.histories_fit_a_task:
        parsed = peers.with_group(parsed)
        partition_key = ("district",)
        window_key = ("district", *STATION_YEAR_KEY)
    else:
        partition_key = window_key = STATION_YEAR_KEY
    partitioned = repartition_by_row_count(
        parsed, sum(counts_by_year.values()), *partition_key
    )
    readings = keep_latest(partitioned, (*window_key, "obs_date"), "reading_id")
    smooth_measures = [name for name in MEASURES if name not in TRACE_MEASURES]
    interpolated = interpolate(readings, window_key, "obs_date", smooth_measures)
    if date_spans is not None:
        interpolated = interpolated.filter(date_span_filter(date_spans))
    filled = peers.fill_values(interpolated, MEASURES)
    return filled if keep_district else filled.drop("district")


def with_district(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each row's ``district``, dropping rows whose station is not in ``stations``."""
    return df.join(stations.select("station", "district"), "station")


def expand_to_stations(district_rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Expand each row to one per ``station`` in its district, salting large districts by station."""
    district_stations = stations.select("district", "station")
    if fits_broadcast(district_stations):
        return district_rows.join(F.broadcast(district_stations), "district")
    return lookup_join(
        district_stations, district_rows, ["district"], "inner", salt_by="station"
    )


def filter_reports_for_peer_fill(
    reports: DataFrame, stations: DataFrame, station_days: DataFrame
) -> DataFrame:
    """Filter reports to the district-days needed to peer-fill ``station_days``."""
    district_days = (
        with_district(station_days, stations).select(*DISTRICT_DAY_KEY).distinct()
    )
    peer_keys = materialize(
        expand_to_stations(district_days, stations).select(*STATION_DAY_KEY)
    )
    salt_column = "reading_id" if "reading_id" in reports.columns else None
    if fits_broadcast(peer_keys):
        return reports.join(F.broadcast(peer_keys), list(STATION_DAY_KEY), "left_semi")
    candidates, _ = SiteDayPrefilter(peer_keys).split(reports)
    return lookup_join(
        candidates, peer_keys, STATION_DAY_KEY, "left_semi", salt_by=salt_column
    )


def collect_readings_by_district_day(
    reports: DataFrame, stations: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return one row per district-day, with arrays holding one element per district station."""
    district_stations = stations.groupBy("district").agg(
        F.sort_array(F.collect_list("station")).alias("station_slots")
    )
    district_days = (
        with_district(get_latest_readings(reports, measures), stations)
        .groupBy(*DISTRICT_DAY_KEY)
        .agg(
            F.collect_list(_slot(F.col("station"), measures, reported=True)).alias(
                "reporting"
            )
        )
    )
    missing_slots = F.transform(
        F.array_except("station_slots", "reporting.station"),
        lambda station: _slot(station, measures, reported=False),
    )
    array_columns = [f"slots.{name}" for name in ("reported", *measures)]
    return (
        measured_join(
            district_days, district_stations, ["district"], salt_by="obs_date"
        )
        .withColumn("slots", F.sort_array(F.concat("reporting", missing_slots)))
        .select(*DISTRICT_DAY_KEY, "station_slots", *array_columns)
    )


def _slot(station: Column, measures: Sequence[str], *, reported: bool) -> Column:
    values = [
        name if reported else F.lit(None).cast("double").alias(name)
        for name in measures
    ]
    return F.struct(
        station.alias("station"), F.lit(reported).alias("reported"), *values
    )
