"""Generators for edge-case input tables. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from trapcast.schema import TABLE_SCHEMAS, WEATHER_CELLS
from trapcast.sources.csv_layouts import REQUEST_FIELDS, RESULT_FIELDS, WEATHER_FIELDS
from trapcast.sources.tables import DEFAULT_SPECIES_FLAGS

# Stations 3 and 4 share coordinates, 8 has a NaN coordinate, and 9 has no weather reports.
STATIONS = [
    (-2, 10, 0.0, 0.0),
    (1, 10, 2.0, 0.0),
    (5, 10, 1.0, 3.0),
    (4, 20, 5.0, 5.0),
    (3, 30, 5.0, 5.0),
    (8, 30, nan, 1.0),
    (9, 30, -4.0, 2.0),
]
COORDINATES = [
    *[(1.0, 0.0), (0.1, -0.0), (2.5, 0.5), (1.0, 2.9), (6.0, 6.0), (-5.0, 2.0)] * 6,
    *[(90.0, -180.0), (None, 1.0), (nan, 1.0), (2.0, inf), (None, None)],
]
DATES = [
    start + timedelta(days)
    for start in (date(1969, 12, 24), date(2008, 12, 20), date(2012, 2, 22))
    for days in range(22)
]
EDGE_CASE_CELLS = [
    *["M", "M", "M", None, None, "-", "", " M", "T", "  T", "  T", "T ", "t", "m"],
    *[
        "+.5",
        "7.",
        " 007 ",
        "-0",
        "1e3",
        "NaN",
        "Infinity",
        "7d",
        "0x10",
        "\t5",
        "5\n",
        "1 2",
    ],
    *["７２", "−3", "29,31", "1;2", ".", "+", "0.1.2", "9" * 400, "0" * 400 + "1.5"],
]
SPECIES = [
    *[name for name, *_ in DEFAULT_SPECIES_FLAGS] * 3,
    *[None, "", "culex pipiens", "CULEX PIPIENS ", "Ａ", "\U0001f99f"],
]
TRAPS = ["T207"] * 6 + ["T212", "T1000", "T002", "T002A", "T235", "T090A", ""]
NEW_TRAPS = [
    "T234",
    "T234B",
    "T2340",
    "T090AB",
    "T200D",
    "T212a",
    "T212C",
    "A",
    "T212A\n",
]
EDGE_CASE_FIELDS = [
    *[
        "",
        "M",
        " M",
        " 12 ",
        "+3",
        "1.",
        "1e2",
        "x",
        "2147483648",
        "9223372036854775808",
        "-",
    ],
    *[
        "2009-1-2",
        "2009-02-30",
        "0000-01-01",
        " 2009-01-02",
        "2009-01",
        "1/2/2009",
        "  T",
    ],
    *['say "hi", twice', "back\\slash\\", "żółć, \U0001f99f", '"' * 3001 + "," * 3000],
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
}


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    reports = [_random_weather_report(rng) for _ in range(520)]
    updates = [_random_weather_report(rng) for _ in range(30)] + rng.sample(reports, 30)
    results = [_random_result(rng) for _ in range(600)]
    results += results[:1] * 200 + rng.sample(results, 40)
    requests = [_random_visit(rng, TRAPS + NEW_TRAPS) for _ in range(150)]
    requests += requests[:10]
    update_rows = _with_ids(rng, updates)
    request_csv_rows = [
        (rng.choice(["7", " 08 ", "", "a,b"]), *visit) for visit in requests
    ]
    terms = [
        (
            str(position),
            position,
            rng.uniform(0, 60),
            rng.choice([20.0, -30.0]),
            rng.gauss(0, 0.3),
        )
        for position in range(-1, 60)
        if position not in (5, 6, 7, 55)
    ]
    terms += [
        ("no center", 5, nan, 1.0, 1.0),
        ("huge", 6, 0.0, 1.0, inf),
        ("", 55, 0.0, 0.0, 1.0),
    ]
    return {
        "stations": STATIONS,
        "weather": _with_ids(rng, reports),
        "weather_updates": update_rows + update_rows[:9],
        "trap_results": _with_ids(rng, results),
        "trap_requests": _with_ids(rng, requests),
        "weather_csv": _random_csv_lines(
            rng, WEATHER_FIELDS, [_random_weather_report(rng, 0.03) for _ in range(400)]
        ),
        "results_csv": _random_csv_lines(rng, RESULT_FIELDS, results[:250]),
        "requests_csv": _random_csv_lines(rng, REQUEST_FIELDS, request_csv_rows),
        "species_flags": list(DEFAULT_SPECIES_FLAGS),
        "model_terms": terms,
    }


def write_data_dir(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> None:
    """Write each input table as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        fields = [column.split() for column in ddl.split(", ")]
        schema = pa.schema([(field, _ARROW_TYPES[dtype]) for field, dtype in fields])
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )


def csv_line(fields: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Serialize one record with the standard library's CSV writer."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _with_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    ids = rng.sample(range(-(2**40), 2**55), len(rows))
    return [(row_id, *row) for row_id, row in zip([-5, 0, *ids], rows)]


def _random_weather_report(rng: random.Random, edge_case_rate: float = 0.3) -> tuple:
    cells = [
        (
            rng.choice(EDGE_CASE_CELLS)
            if rng.random() < edge_case_rate
            else f"{rng.uniform(-5, 90):.1f}"
        )
        for _ in WEATHER_CELLS
    ]
    return (rng.choice([-2, 1, 5, 4, 3, 8, 77]), rng.choice(DATES), *cells)


def _random_visit(rng: random.Random, traps: list[str]) -> tuple:
    visit_date = rng.choice(DATES) + timedelta(rng.choice([0] * 9 + [40]))
    accuracy = rng.choice([3.0, 8.0, 9.0, None, nan, -inf])
    attributes = (rng.choice(SPECIES), 12, " N ELM", rng.choice(traps), None)
    return (
        visit_date,
        "1 Elm, Anytown",
        *attributes,
        *rng.choice(COORDINATES),
        accuracy,
    )


def _random_result(rng: random.Random) -> tuple:
    count = rng.choice([None, -3, 0, 1, 10, 11, 25, 50, 50])
    label = int(rng.random() < 0.15 + (count or 0) / 120)
    return (*_random_visit(rng, TRAPS), count, rng.choice([label] * 20 + [None, 2, -1]))


def _random_csv_lines(
    rng: random.Random, layout: tuple, rows: list[tuple]
) -> list[tuple]:
    column_names = [field.header for field in layout]
    default_order = list(range(len(column_names)))
    columns_by_file = {
        "a usual.csv": default_order,
        "b=also/usual%20+.csv": default_order,
        "Ａ reordered.csv": rng.sample(default_order, len(default_order)),
        "\U0001f99f repeated name.csv": [len(column_names) - 2, *default_order],
        "lacks one.csv": [i for i in default_order if i != 4],
        "lacks the date.csv": default_order[2:],
    }
    lines = [
        ("header only.csv", 1, csv_line(column_names)),
        *[("no header.csv", line_no, csv_line(column_names)) for line_no in (2, 3)],
        ("broken header.csv", 1, '"' + csv_line(column_names)),
        ("broken header.csv", 2, csv_line(column_names)),
        ("empty header.csv", 1, ""),
        ("empty header.csv", 5, ""),
    ]
    for file_name, columns in columns_by_file.items():
        header = csv_line(
            [column_names[i] for i in columns], rng.choice([0, csv.QUOTE_ALL])
        )
        lines.append((file_name, 1, header))
        for line_no, row in enumerate(rng.sample(rows, len(rows) // 3), start=2):
            cells = [
                rng.choice(EDGE_CASE_FIELDS) if rng.random() < 0.03 else row[i]
                for i in columns
            ]
            line = csv_line(cells, rng.choice([0] * 9 + [csv.QUOTE_ALL])).replace(
                "\n", ""
            )
            bad_lines = [
                "",
                header,
                line + ",",
                line[: len(line) // 3],
                f'x"{line}',
                f'"a"b{line}',
            ]
            lines.append(
                (
                    file_name,
                    line_no,
                    rng.choice(bad_lines) if rng.random() < 0.1 else line,
                )
            )
    rng.shuffle(lines)
    return lines
