"""Readers for the Parquet input tables, with defaults for the two lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trapcast.runtime import small_table
from trapcast.schema import TABLE_SCHEMAS

# The default network of two stations in one district: station, district, latitude, longitude.
DEFAULT_STATIONS = (
    (1, 1, 41.995, -87.933),
    (2, 1, 41.786, -87.752),
)

# The six default indicator flags per species. The mixed category sets the flags of both its
# species, and an unspecified catch is treated as CULEX PIPIENS.
DEFAULT_SPECIES_FLAGS = (
    ("CULEX RESTUANS", 1, 0, 0, 0, 0, 0),
    ("CULEX TERRITANS", 0, 1, 0, 0, 0, 0),
    ("CULEX PIPIENS", 0, 0, 1, 0, 0, 0),
    ("CULEX PIPIENS/RESTUANS", 1, 0, 1, 0, 0, 0),
    ("CULEX ERRATICUS", 0, 0, 0, 1, 0, 0),
    ("CULEX SALINARIUS", 0, 0, 0, 0, 1, 0),
    ("CULEX TARSALIS", 0, 0, 0, 0, 0, 1),
    ("UNSPECIFIED CULEX", 0, 0, 1, 0, 0, 0),
)


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or directory with the declared schema of the named table."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table), table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_stations(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the stations from Parquet, or return the defaults if ``path`` is None."""
    if path is None:
        return small_table(spark, DEFAULT_STATIONS, TABLE_SCHEMAS["stations"])
    return read_parquet(spark, path, "stations")


def read_species_flags(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the species lookup table from Parquet, or return the defaults if ``path`` is None."""
    if path is None:
        return small_table(spark, DEFAULT_SPECIES_FLAGS, TABLE_SCHEMAS["species_flags"])
    return read_parquet(spark, path, "species_flags")
