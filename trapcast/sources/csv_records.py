"""Parse CSV lines into typed records by position, by each file's header, or with type inference.

Spark's CSV reader maps fields by position in all files, and which malformed lines it detects
depends on the columns selected. These parsers consistently accept or reject each line, and record
a reason for every rejection.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapcast.audit import Audit
from trapcast.functions.parsing import (
    bigint_sql,
    csv_fields_sql,
    decimal_sql,
    is_decimal_sql,
    literal_sql,
    null_if_marker_sql,
)
from trapcast.operators.joins import measured_join
from trapcast.runtime import with_pushdown_barrier, materialize

LINE_KEY = ("file_name", "line_no")

# Parser for each inferred type, ordered from narrowest to widest.
_INFERRED_PARSERS = {"bigint": bigint_sql, "double": decimal_sql, "string": None}


@dataclass(frozen=True)
class Field:
    """Mapping from a CSV field to a column.

    Empty strings and ``null_marks`` become null, which rejects the line if the field is
    ``required``. Other values are converted with ``parse``, if set, and the line is rejected if
    the result is null.
    """

    column: str
    header: str
    parse: Callable[[str], str] | None = None
    required: bool = False
    null_marks: tuple[str, ...] = ()


@dataclass(frozen=True)
class ParsedLines:
    """Parsed non-header lines, each with its typed ``columns`` or a rejection ``reason``."""

    lines: DataFrame
    columns: Sequence[str]

    @property
    def accepted(self) -> DataFrame:
        """The valid typed records, with their source file and line number."""
        return self.lines.filter("reason IS NULL").selectExpr(*LINE_KEY, *self.columns)

    @property
    def rejected(self) -> DataFrame:
        """The rejected lines, with their original text and rejection reason."""
        return self.lines.filter("reason IS NOT NULL").selectExpr(
            *LINE_KEY, "reason", "line_text"
        )

    def stored(self) -> ParsedLines:
        """Return a materialized copy that can be reused without parsing again."""
        return replace(self, lines=materialize(self.lines))

    def quarantine(self, audit: Audit, check_name: str) -> DataFrame:
        """Write rejected lines to the audit output and return the accepted records.

        A strict audit fails on missing or unparseable values, but not on structural errors.
        """
        materialized = self.stored()
        audit.check(
            check_name,
            materialized.rejected,
            fatal=F.col("reason").rlike("^(missing|unreadable) "),
        )
        return materialized.accepted


def parse_by_position(lines: DataFrame, fields: Sequence[Field]) -> ParsedLines:
    """Parse fields in the given order, ignoring headers."""
    records = split_records(lines).withColumn("_width", F.lit(len(fields)))
    return _parse_fields(records, fields, [str(index) for index in range(len(fields))])


def parse_by_header(lines: DataFrame, fields: Sequence[Field]) -> ParsedLines:
    """Parse fields by each file's header, using the last occurrence of a duplicate name."""
    # A name missing from the header gets an out-of-bounds index, which reads as null.
    indices_sql = ", ".join(
        f"size(names) - int(array_position(reverse(names), {literal_sql(field.header)}))"
        for field in fields
    )
    layouts = _parse_headers(lines).selectExpr(
        "file_name", "size(names) AS _width", f"array({indices_sql}) AS _places"
    )
    with_layout = measured_join(
        lines, materialize(layouts), ["file_name"], salt_by="line_no"
    )
    records = split_records(with_layout)
    return _parse_fields(
        records, fields, [f"_places[{index}]" for index in range(len(fields))]
    )


def parse_with_inferred_types(
    lines: DataFrame,
    fields: Sequence[Field],
    inferred: Sequence[Field],
    null_marks: Sequence[str],
) -> ParsedLines:
    """Parse by header, giving each ``inferred`` field the narrowest type that fits every file."""
    types_df = (
        infer_types(lines, null_marks)
        .filter(F.col("field_name").isin([field.header for field in inferred]))
        .filter("value_count > 0")
        .groupBy("field_name")
        .agg(F.collect_set("inferred_type"))
    )
    types_by_header = dict(types_df.collect())

    def apply_inferred_type(field: Field) -> Field:
        widest_type = max(
            types_by_header.get(field.header, ["double"]),
            key=list(_INFERRED_PARSERS).index,
        )
        return replace(
            field, parse=_INFERRED_PARSERS[widest_type], null_marks=tuple(null_marks)
        )

    return parse_by_header(lines, [*fields, *map(apply_inferred_type, inferred)])


def infer_types(lines: DataFrame, null_marks: Sequence[str] = ()) -> DataFrame:
    """Return the inferred type and null count for each header field in each file.

    Values are aggregated by file, field count and position before joining to the headers, so the
    join size is independent of file size.
    """
    field_stats = (
        split_records(lines)
        .selectExpr(
            "file_name", "size(cells) AS width", "posexplode(cells) AS (place, cell)"
        )
        .withColumn("cell", F.expr(null_if_marker_sql("cell", ["", *null_marks])))
        .groupBy("file_name", "width", "place")
        .agg(
            F.expr("count(cell) AS value_count"),
            F.expr("count_if(cell IS NULL) AS null_count"),
            F.expr(f"count({bigint_sql('cell')}) = count(cell) AS integers"),
            F.expr(f"count_if({is_decimal_sql('cell')}) = count(cell) AS decimals"),
        )
    )
    header_fields = _parse_headers(lines).selectExpr(
        "file_name", "size(names) AS width", "posexplode(names) AS (place, field_name)"
    )
    value_count = F.coalesce("value_count", F.lit(0))
    inferred_type = (
        F.when(value_count == 0, "double")
        .when(F.col("integers"), "bigint")
        .when(F.col("decimals"), "double")
        .otherwise("string")
    )
    return header_fields.join(
        field_stats, ["file_name", "width", "place"], "left"
    ).select(
        "file_name",
        (F.col("place") + 1).alias("field_no"),
        "field_name",
        inferred_type.alias("inferred_type"),
        value_count.alias("value_count"),
        F.coalesce("null_count", F.lit(0)).alias("null_count"),
    )


def find_ragged_lines(lines: DataFrame, expected_count: int) -> DataFrame:
    """The records with another number of fields; ``field_count`` is null for broken quoting."""
    return (
        split_records(lines)
        .select(
            *LINE_KEY,
            F.array_size("cells").alias("field_count"),
            F.lit(expected_count).alias("expected_count"),
            "line_text",
        )
        .filter("field_count IS DISTINCT FROM expected_count")
    )


def split_records(lines: DataFrame) -> DataFrame:
    """Skip the headers and split each remaining line into a ``cells`` array."""
    return _with_csv_fields(lines.filter("line_no > 1"), "cells")


def _parse_headers(lines: DataFrame) -> DataFrame:
    return _with_csv_fields(lines.filter("line_no = 1"), "names").filter(
        F.array_size("names") > 0
    )


def _with_csv_fields(lines: DataFrame, output_column: str) -> DataFrame:
    return with_pushdown_barrier(
        lines, f"{csv_fields_sql('line_text')} AS {output_column}"
    )


def _parse_fields(
    records: DataFrame, fields: Sequence[Field], index_exprs: Sequence[str]
) -> ParsedLines:
    rejection_rules = {
        "no readable header": "_width IS NULL",
        "broken quoting": "cells IS NULL",
        "wrong field count": "size(cells) != _width",
    }
    raw_exprs, parsed_exprs = [], []
    for field, index_expr in zip(fields, index_exprs, strict=True):
        raw_column = f"_{field.column}_text"
        raw_exprs.append(
            f"{null_if_marker_sql(f'get(cells, {index_expr})', ['', *field.null_marks])} AS {raw_column}"
        )
        parsed_exprs.append(
            f"{field.parse(raw_column) if field.parse else raw_column} AS {field.column}"
        )
        if field.required:
            rejection_rules[f"missing {field.header}"] = f"{raw_column} IS NULL"
        if field.parse:
            rejection_rules[f"unreadable {field.header}"] = (
                f"{field.column} IS NULL AND {raw_column} IS NOT NULL"
            )

    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal_sql(reason)}"
        for reason, condition in rejection_rules.items()
    )
    parsed = with_pushdown_barrier(records.selectExpr("*", *raw_exprs), *parsed_exprs)
    columns = [field.column for field in fields]
    validated = parsed.selectExpr("*", f"CASE {when_clauses} END AS reason").selectExpr(
        *LINE_KEY,
        *columns,
        "reason",
        "if(reason IS NULL, NULL, line_text) AS line_text",
    )
    return ParsedLines(validated, columns)
