"""Job input locations and loading, for Parquet tables or raw CSV files."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from trapcast.audit import Audit
from trapcast.operators.ordering import add_row_numbers
from trapcast.plans.dataset import Dataset
from trapcast.sources.csv_layouts import CsvParsers, as_observations
from trapcast.sources.csv_lines import read_lines
from trapcast.sources.csv_records import LINE_KEY
from trapcast.sources.tables import (
    read_parquet,
    read_species_flags,
    read_stations,
    table_path,
)


@dataclass(frozen=True)
class Inputs:
    """Input paths. ``file_format`` applies to the weather, results and requests.

    The station and species lookup tables are always Parquet; if their paths are omitted, the
    defaults in :mod:`trapcast.sources.tables` apply.
    """

    weather: str
    results: str | None = None
    requests: str | None = None
    stations: str | None = None
    species_flags: str | None = None
    file_format: Literal["parquet", "csv"] = "parquet"

    @classmethod
    def from_folder(cls, data_dir: str) -> Inputs:
        """Build the input paths for the Parquet tables in ``data_dir``."""
        tables = (
            "weather",
            "trap_results",
            "trap_requests",
            "stations",
            "species_flags",
        )
        return cls(*[table_path(data_dir, table) for table in tables])

    def open(self, spark: SparkSession, parsers: CsvParsers, audit: Audit) -> Dataset:
        """Open the inputs as a dataset. CSV is read with ``parsers``; rejects go to ``audit``."""
        paths = {
            "weather": self.weather,
            "trap_results": self.results,
            "trap_requests": self.requests,
        }

        def load_table(table: str) -> DataFrame:
            if table == "stations":
                return read_stations(spark, self.stations)
            if table == "species_flags":
                return read_species_flags(spark, self.species_flags)
            if paths[table] is None:
                raise ValueError(f"this job needs a path for {table}")
            if self.file_format == "csv":
                return parse_csv_table(
                    read_lines(spark, paths[table]), table, parsers, audit
                )
            return read_parquet(spark, paths[table], table)

        return Dataset(spark, load_table)


def parse_csv_table(
    lines: DataFrame, table: str, parsers: CsvParsers, audit: Audit
) -> DataFrame:
    """Parse CSV lines into the named table, assigning sequential ids to the accepted lines."""
    parse, id_col = {
        "weather": (parsers.weather, "reading_id"),
        "trap_results": (parsers.results, "result_id"),
        "trap_requests": (parsers.requests, "request_id"),
    }[table]
    records = parse(lines).quarantine(audit, f"rejected_{table}_lines")
    return add_row_numbers(
        records if table == "weather" else as_observations(records), LINE_KEY, id_col
    )
