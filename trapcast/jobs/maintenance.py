"""Table maintenance jobs. Each commits atomically and is safe to rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapcast.audit import Audit
from trapcast.operators.day_offsets import (
    SiteDayPrefilter,
    offset_site_dates,
    offset_date_filter,
)
from trapcast.operators.latest import apply_updates
from trapcast.operators.ordering import add_row_numbers
from trapcast.operators.peers import PeerGroups
from trapcast.plans.dataset import Dataset
from trapcast.plans.features import LAGGED_OFFSETS, update_lagged_features
from trapcast.plans.weather import (
    FORECAST_TRACE,
    get_latest_reports,
    filter_reports_for_peer_fill,
    parse_reports,
)
from trapcast.runtime import materialize
from trapcast.schema import (
    LABEL_COLUMN,
    LAGGED_MEASURES,
    STATION_DAY_KEY,
    WEATHER_CELLS,
)
from trapcast.sources.csv_layouts import HEADER_PARSERS, as_observations
from trapcast.sources.csv_records import LINE_KEY
from trapcast.sources.store import StoredTable

# Each task keeps one open file and one buffered row group per year partition.
_MAX_OPEN_YEARS = 16
_YEARLY_WRITE_OPTIONS = {"parquet.block.size": str(2**24), "compression": "zstd"}


def year_partitioned_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the weather or feature table at ``path``, partitioned by ``obs_year``."""
    return StoredTable(
        spark,
        path,
        "obs_year",
        options=_YEARLY_WRITE_OPTIONS,
        open_files=_MAX_OPEN_YEARS,
    )


def open_results_table(results: DataFrame, path: str) -> StoredTable:
    """Open the results table. If missing, create it from ``results`` with null lineage columns."""
    table = StoredTable(results.sparkSession, path)
    if not table.exists():
        lineage_exprs = ("string(NULL) AS file_name", "bigint(NULL) AS line_no")
        table.replace(results.selectExpr("*", *lineage_exprs))
    return table


def append_result_lines(table: StoredTable, lines: DataFrame, audit: Audit) -> None:
    """Append valid lines that are not yet in the table, with ids continuing from its maximum."""
    existing = table.read()
    incoming = HEADER_PARSERS.results(lines).quarantine(audit, "rejected_lines")
    new_records = incoming.join(
        existing.filter("file_name IS NOT NULL"), list(LINE_KEY), "left_anti"
    )
    (next_id,) = existing.selectExpr("coalesce(max(result_id), 0) + 1").first()
    numbered = add_row_numbers(
        as_observations(new_records), LINE_KEY, "result_id", start=next_id
    )
    table.append(numbered.selectExpr(*existing.columns))


def open_weather_table(reports: DataFrame, path: str) -> StoredTable:
    """Open the weather table. If missing, create it from the latest report per station-day."""
    table = year_partitioned_table(reports.sparkSession, path)
    if not table.exists():
        # Only station-days with duplicate reports need their weather columns sorted and shuffled.
        duplicate_filter = SiteDayPrefilter(
            reports.groupBy(*STATION_DAY_KEY).count().filter("count > 1")
        )
        candidates, unique_reports = duplicate_filter.split(reports)
        latest = get_latest_reports(candidates).unionByName(
            unique_reports.select(*STATION_DAY_KEY, *WEATHER_CELLS)
        )
        table.replace(latest.withColumn("obs_year", F.year("obs_date")))
    return table


def merge_weather_updates(table: StoredTable, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the weather table, rewriting only the affected year partitions.

    Returns the full table, re-read after the write, with this merge's ``outcome`` for each row.
    """
    years = table.partitions_of(updates.withColumn("obs_year", F.year("obs_date")))
    existing = table.read(years).select(*STATION_DAY_KEY, *WEATHER_CELLS)
    candidates, unaffected = SiteDayPrefilter(updates).split(existing)
    updated = apply_updates(
        candidates, get_latest_reports(updates, "update_id"), STATION_DAY_KEY
    )
    merged = updated.unionByName(unaffected.withColumn("outcome", F.lit("kept")))
    table.replace_partitions(merged.withColumn("obs_year", F.year("obs_date")))
    is_rewritten = F.col("obs_year").cast("string").isin(years)
    outcome = F.when(is_rewritten, F.col("outcome")).otherwise("kept")
    return table.read().withColumn("outcome", outcome).drop("obs_year")


def open_lagged_table(dataset: Dataset, path: str) -> StoredTable:
    """Open the lagged feature table. If missing, build it from all results."""
    table = year_partitioned_table(dataset.spark, path)
    if not table.exists():
        columns = ("result_id", *STATION_DAY_KEY, "obs_year", "features", LABEL_COLUMN)
        table.replace(dataset.lagged(dataset.results).select(*columns))
    return table


def refresh_lagged_table(
    table: StoredTable, weather: StoredTable, stations: DataFrame, updates: DataFrame
) -> DataFrame:
    """Upsert ``updates`` into the weather table and incrementally refresh the lagged features.

    Returns the changed rows. Imputation reads the stored weather, so earlier updates are preserved.
    Only the affected district-days are re-imputed, only trap observations in the following week
    are shuffled and compared, and only year partitions with a changed row are rewritten.
    """
    current_weather = merge_weather_updates(weather, updates).filter(
        offset_date_filter(updates, [0])
    )
    peer_reports = filter_reports_for_peer_fill(current_weather, stations, updates)
    readings = parse_reports(peer_reports, LAGGED_MEASURES, FORECAST_TRACE)
    imputed = materialize(PeerGroups(stations).fill_days(readings, LAGGED_MEASURES))
    lead_offsets = [-offset for offset in LAGGED_OFFSETS]
    relevant_readings = imputed.filter(offset_date_filter(table.read(), LAGGED_OFFSETS))
    affected_filter = SiteDayPrefilter(
        offset_site_dates(relevant_readings, lead_offsets)
    )
    candidates, _ = affected_filter.split(table.read())
    recomputed = materialize(update_lagged_features(candidates, relevant_readings))
    changed = recomputed.filter("changed_entries > 0")

    years = table.partitions_of(changed)
    _, unaffected = affected_filter.split(table.read(years))
    refreshed = recomputed.filter(F.col("obs_year").cast("string").isin(years)).drop(
        "changed_entries"
    )
    table.replace_partitions(unaffected.unionByName(refreshed))
    return changed


def store_centered_features(dataset: Dataset, path: str) -> StoredTable:
    """Overwrite the table at ``path`` with the ids, labels and 267 features of all results."""
    features = dataset.centered(dataset.results).select(
        "result_id", "obs_year", "features", LABEL_COLUMN
    )
    return year_partitioned_table(dataset.spark, path).replace(features)
