"""Test column expressions against known values and Python's standard library parsers."""

from __future__ import annotations

import csv
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward import csv_line
from trapcast.functions import dates, numeric, parsing
from trapcast.plans.observations import canonical_trap


@pytest.fixture(scope="module")
def evaluate(table):
    def evaluate_expression(expression, inputs, input_type="string"):
        column = F.expr(expression) if isinstance(expression, str) else expression
        df = table([[value] for value in inputs], f"x {input_type}")
        return dict(df.select("x", column).collect())

    return evaluate_expression


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_parser_accepts_only_plain_decimals(evaluate, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {"0448": 448, " -1.50 ": -1.5, "+.5": 0.5, "7.": 7, "1" + "0" * 308: 1e308}
    # Synthetic malformed values.
    invalid = [
        "M",
        "-",
        "T",
        "",
        ".",
        "1e3",
        "NaN",
        "inf",
        "7d",
        "\t5",
        "5\n",
        "７２",
        "9" * 309,
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(parsing.decimal_sql("x"), expected) == expected


def test_invalid_or_overflowing_integers_parse_to_null(evaluate):
    expected = {
        " +007 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
        "": None,
    }
    assert evaluate(parsing.int_sql("x"), expected) == expected
    expected = {"2147483648": 2**31, str(2**63): None}
    assert evaluate(parsing.bigint_sql("x"), expected) == expected


def test_invalid_or_incomplete_dates_parse_to_null(evaluate):
    valid = {"2015-6-1": date(2015, 6, 1), "2012-02-29": date(2012, 2, 29)}
    invalid = [
        "2015-02-29",
        "2015-06",
        "15-06-01",
        "0000-01-01",
        "2015-06-01 ",
        "6/1/2015",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(parsing.date_sql("x"), expected) == expected


def test_malformed_csv_quoting_parses_to_null(evaluate):
    valid = {"": [], ",": ["", ""], '""': [""], '"a,""b""",c\\,': ['a,"b"', "c\\", ""]}
    expected = valid | dict.fromkeys(['"open', 'in"side', '"a"b', ' "a"', '"a""'])
    assert evaluate(parsing.csv_fields_sql("x"), expected) == expected


def test_long_csv_fields_are_not_truncated(evaluate):
    fields = ['", ' * 200_000, "end"]
    line = csv_line(fields)
    assert evaluate(parsing.csv_fields_sql("x"), [line]) == {line: fields}


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.lists(st.text('",\\ aé\t'), min_size=1), min_size=20),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_fields_round_trip(evaluate, records, quoting):
    expected = {csv_line(fields, quoting): fields for fields in records}
    assert evaluate(parsing.csv_fields_sql("x"), expected) == expected


def test_null_markers_support_quotes_and_backslashes(evaluate):
    expected = {"it's": None, "\\N": None, "N": "N"}
    assert (
        evaluate(parsing.null_if_marker_sql("x", ["it's", "\\N"]), expected) == expected
    )


def test_week_based_day_keeps_its_offset_near_new_year(evaluate):
    expected = {
        date(2007, 5, 29): 149,
        date(2008, 12, 29): 0,
        date(2010, 6, 10): -210,
        date(2011, 6, 10): -203,
    }
    assert evaluate(dates.week_based_day(F.col("x")), expected, "date") == expected


def test_satellite_traps_map_to_parent_trap_id(evaluate):
    expected = {"T002A": "T002", "T234": "T235", "T234B": "T235", "T090AB": "T090A"}
    expected |= {trap_id: trap_id for trap_id in ("T200D", "T200a", "T2340", "T1A\n")}
    assert evaluate(canonical_trap(F.col("x")), expected) == expected


def test_weight_from_count_divides_by_ten_and_rounds_up(evaluate):
    expected = {None: 1, -20: 0, 0: 0, 1: 1, 10: 1, 11: 2, 50: 5}
    assert evaluate(numeric.weight_from_count(F.col("x")), expected, "int") == expected


def test_threshold_is_exclusive_in_both_directions(evaluate):
    decisions = F.array(
        numeric.apply_threshold(F.col("x")),
        numeric.apply_threshold(F.col("x"), below=True),
    )
    expected = {0.2: [False, True], 0.5: [False, False], 0.8: [True, False]}
    assert evaluate(decisions, expected, "double") == expected


def test_squared_length_is_euclidean(evaluate):
    squared = numeric.squared_length(F.col("x"), F.lit(4.0))
    assert evaluate(squared, [-3.0, None], "double") == {-3.0: 25.0, None: None}
