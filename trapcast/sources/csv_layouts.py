"""CSV layouts for weather, result and request files, and the three strategies for parsing them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trapcast.functions.parsing import bigint_sql, date_sql, decimal_sql, int_sql
from trapcast.schema import (
    CORE_MEASURES,
    LABEL_COLUMN,
    MISSING_MARKERS,
    TABLE_SCHEMAS,
    WEATHER_CELL_HEADERS,
)
from trapcast.sources.csv_records import (
    Field,
    ParsedLines,
    parse_by_header,
    parse_by_position,
    parse_with_inferred_types,
)

_NULL_MARKERS = ("M",)

_ID_FIELD = Field("id_text", "Id")
_STATION_FIELD = Field("station", "Station", bigint_sql, required=True)
_DATE_FIELD = Field("obs_date", "Date", date_sql, required=True)
_WEATHER_CELL_FIELDS = tuple(
    Field(column, header) for column, header in WEATHER_CELL_HEADERS.items()
)
_OBSERVATION_FIELDS = (
    _DATE_FIELD,
    Field("address", "Address"),
    Field("species", "Species"),
    Field("block_text", "Block"),
    Field("street", "Street"),
    Field("trap", "Trap"),
    Field("address_number_and_street", "AddressNumberAndStreet"),
    Field("latitude", "Latitude", decimal_sql, required=True, null_marks=_NULL_MARKERS),
    Field(
        "longitude", "Longitude", decimal_sql, required=True, null_marks=_NULL_MARKERS
    ),
    Field("accuracy_text", "AddressAccuracy"),
)

WEATHER_FIELDS = (_STATION_FIELD, _DATE_FIELD, *_WEATHER_CELL_FIELDS)
RESULT_FIELDS = (
    *_OBSERVATION_FIELDS,
    Field(
        "num_mosquitos",
        "NumMosquitos",
        int_sql,
        required=True,
        null_marks=_NULL_MARKERS,
    ),
    Field(LABEL_COLUMN, "WnvPresent", int_sql, required=True, null_marks=_NULL_MARKERS),
)
REQUEST_FIELDS = (_ID_FIELD, *_OBSERVATION_FIELDS)

# Numeric columns that header-based parsing leaves as strings: source -> (target column, parser).
_TEXT_COLUMN_CASTS = {
    "block_text": ("block_no", int_sql),
    "accuracy_text": ("address_accuracy", decimal_sql),
}


@dataclass(frozen=True)
class CsvParsers:
    """The weather, result and request parsers for one parsing strategy."""

    weather: Callable[[DataFrame], ParsedLines]
    results: Callable[[DataFrame], ParsedLines]
    requests: Callable[[DataFrame], ParsedLines]


def _make_positional_parser(
    fields: tuple[Field, ...],
) -> Callable[[DataFrame], ParsedLines]:
    def to_positional_field(field: Field) -> Field:
        column, parse = _TEXT_COLUMN_CASTS.get(
            field.column, (field.column, field.parse)
        )
        return replace(
            field,
            column=column,
            parse=decimal_sql if column in CORE_MEASURES else parse,
            required=field in (_STATION_FIELD, _DATE_FIELD),
            null_marks=_NULL_MARKERS,
        )

    return partial(
        parse_by_position, fields=[to_positional_field(field) for field in fields]
    )


def _make_inferring_parser(
    fields: tuple[Field, ...], null_marks: tuple[str, ...] = ()
) -> Callable[[DataFrame], ParsedLines]:
    fixed_type_columns = ("id_text", "station", "obs_date", "species", "trap")
    return partial(
        parse_with_inferred_types,
        fields=[field for field in fields if field.column in fixed_type_columns],
        inferred=[
            Field(field.column, field.header)
            for field in fields
            if field.column not in fixed_type_columns
        ],
        null_marks=null_marks,
    )


# Map fields by position, ignoring headers. Numbers are typed; non-key fields may be empty or M.
POSITIONAL_PARSERS = CsvParsers(
    _make_positional_parser(WEATHER_FIELDS),
    _make_positional_parser(RESULT_FIELDS),
    _make_positional_parser(REQUEST_FIELDS),
)

# Map fields by each file's header. Keys, coordinates, counts and labels are typed and required.
HEADER_PARSERS = CsvParsers(
    partial(parse_by_header, fields=WEATHER_FIELDS),
    partial(parse_by_header, fields=RESULT_FIELDS),
    partial(parse_by_header, fields=REQUEST_FIELDS),
)

# Map fields by each file's header and infer types for all but the identifier and key columns.
INFERRING_PARSERS = CsvParsers(
    _make_inferring_parser(WEATHER_FIELDS, MISSING_MARKERS),
    _make_inferring_parser(RESULT_FIELDS),
    _make_inferring_parser(REQUEST_FIELDS),
)


def as_observations(records: DataFrame) -> DataFrame:
    """Conform result or request records to the Parquet tables' column names and numeric types.

    Values that are not valid numbers of the target type become null.
    """
    renamed = records.withColumnsRenamed(
        {
            source_column: cast_spec[0]
            for source_column, cast_spec in _TEXT_COLUMN_CASTS.items()
        }
    )
    source_types = dict(renamed.dtypes)
    casts = {}
    for column in StructType.fromDDL(TABLE_SCHEMAS["trap_results"]):
        name = column.name
        target_type = column.dataType.simpleString()
        if (
            target_type in ("int", "double")
            and source_types.get(name, target_type) != target_type
        ):
            value = (
                F.expr(decimal_sql(name))
                if source_types[name] == "string"
                else F.col(name)
            )
            casts[name] = F.when(
                value.try_cast(target_type) == value, value.try_cast(target_type)
            )
    return renamed.withColumns(casts)
