"""Strict parsing of strings into numbers, dates and CSV fields.

Spark's casts accept more than the feeds allow (``NaN``, ``1e3``, ``7d``, ``2015-06``), so each
parser validates the format first. Unparseable input becomes null, with or without ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from trapcast.functions.numeric import finite_sql

# Possessive quantifiers prevent regex backtracking, so input of any length is safe.
_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++) *+\z"
_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_CSV_FIELD = r'(?>"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_RECORD = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"


def literal_sql(value: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_decimal_sql(text: str) -> str:
    """Match ASCII digits with an optional sign, decimal point and surrounding spaces."""
    return f"{text} RLIKE r'{_DECIMAL}'"


def decimal_sql(text: str) -> str:
    """Parse a plain decimal as a double, returning null on invalid input or overflow."""
    return finite_sql(f"if({is_decimal_sql(text)}, try_cast({text} AS double), NULL)")


def int_sql(text: str) -> str:
    """Parse a 32-bit integer, ignoring surrounding spaces."""
    return f"if({text} RLIKE r'{_INTEGER}', try_cast({text} AS int), NULL)"


def bigint_sql(text: str) -> str:
    """Parse a 64-bit integer, ignoring surrounding spaces."""
    return f"if({text} RLIKE r'{_INTEGER}', try_cast({text} AS bigint), NULL)"


def date_sql(text: str) -> str:
    """Parse a valid year-month-day date with a four-digit year and optional zero padding."""
    return f"if({text} RLIKE r'{_DATE}', try_cast({text} AS date), NULL)"


def null_if_marker_sql(text: str, markers: Sequence[str]) -> str:
    """Return null if the text exactly matches a missing-value marker, otherwise the text."""
    return f"if({text} IN ({', '.join(map(literal_sql, markers))}), NULL, {text})"


def csv_fields_sql(line: str) -> str:
    """Split one RFC 4180 record into an array of unquoted fields.

    An empty line has no fields. Malformed quoting, which Spark's CSV reader would tolerate, returns
    null: an unclosed quote, a quote inside an unquoted field, or text after a closing quote.
    """
    return f"""
        CASE
            WHEN {line} = '' THEN array()
            WHEN NOT contains({line}, '"') THEN split({line}, ',')
            WHEN {line} RLIKE r'{_CSV_RECORD}' THEN transform(
                regexp_extract_all({line} || ',', r'({_CSV_FIELD}),', 1),
                field -> if(
                    startswith(field, '"'),
                    replace(substr(field, 2, length(field) - 2), '""', '"'),
                    field
                )
            )
        END
    """
