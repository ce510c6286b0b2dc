"""Load and profile delivered CSV files, which are archived as tables of raw lines.

The loaders quarantine rejected lines through the audit; a strict audit fails on unparseable values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trapcast.audit import Audit
from trapcast.operators.unions import union_with_tag
from trapcast.plans.observations import with_default_count
from trapcast.schema import MISSING_MARKERS
from trapcast.sources import csv_layouts
from trapcast.sources.csv_records import infer_types, find_ragged_lines
from trapcast.sources.tables import read_table


def load_weather_csv(
    spark: SparkSession, data_dir: str, *, audit: Audit | None = None
) -> DataFrame:
    """Parse weather lines into a typed table, mapping fields by position.

    An empty field or ``M`` becomes null. A line is rejected if its quoting is malformed, it does
    not have exactly 22 fields, or its station, date or a numeric measure cannot be parsed.
    Duplicate reports and unknown stations are kept.
    """
    parsed = csv_layouts.POSITIONAL_PARSERS.weather(
        read_table(spark, data_dir, "weather_csv")
    )
    return parsed.quarantine(audit or Audit.lenient(spark), "rejected_lines")


def load_results_csv(
    spark: SparkSession, data_dir: str, *, audit: Audit | None = None
) -> DataFrame:
    """Parse trap-result lines into a typed table, mapping fields by each file's header.

    A line needs a valid date, coordinates, count and label, and as many fields as its header. The
    other columns remain strings, and are null if missing from the file.
    """
    parsed = csv_layouts.HEADER_PARSERS.results(
        read_table(spark, data_dir, "results_csv")
    )
    return parsed.quarantine(audit or Audit.lenient(spark), "rejected_lines")


def load_requests_csv(
    spark: SparkSession, data_dir: str, *, audit: Audit | None = None
) -> DataFrame:
    """Parse request lines into a typed table, keeping ids as strings and adding the default count.

    A line needs a valid date and coordinates, and as many fields as its header. Rows are not
    deduplicated by id.
    """
    parsed = csv_layouts.HEADER_PARSERS.requests(
        read_table(spark, data_dir, "requests_csv")
    )
    return with_default_count(
        parsed.quarantine(audit or Audit.lenient(spark), "rejected_lines")
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types, to show where numeric columns would load as strings.

    Returns one row per file and header field: ``bigint`` or ``double`` if every value fits, else
    ``string``. Missing markers count as null in weather files only.
    """
    null_markers = {"weather": MISSING_MARKERS, "results": (), "requests": ()}
    by_source = {
        source: infer_types(read_table(spark, data_dir, f"{source}_csv"), markers)
        for source, markers in null_markers.items()
    }
    return union_with_tag("source", by_source)


def csv_ragged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that a positional reader drops for broken quoting or a wrong number of fields.

    Lines are measured against the usual layout of their kind, not against their file's header, so
    every line of a file with an extra column is listed.
    """
    layouts = {
        "weather": csv_layouts.WEATHER_FIELDS,
        "results": csv_layouts.RESULT_FIELDS,
        "requests": csv_layouts.REQUEST_FIELDS,
    }
    by_source = {
        source: find_ragged_lines(
            read_table(spark, data_dir, f"{source}_csv"), len(fields)
        )
        for source, fields in layouts.items()
    }
    return union_with_tag("source", by_source)
