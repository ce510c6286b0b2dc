"""Integration tests for CSV input and output, and the jobs and CLI commands that use them."""

from __future__ import annotations

import csv
import gzip
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from pytest import approx

from tests import awkward
from trapcast.audit import Audit, DataQualityError
from trapcast.cli import main
from trapcast.jobs import same_day, scoring
from trapcast.jobs.inputs import Inputs
from trapcast.sources import csv_layouts
from trapcast.sources.csv_lines import read_lines
from trapcast.sources.predictions import (
    get_prediction_table,
    write_decisions,
    write_probabilities,
)
from trapcast.sources.store import StoredTable

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"


def read_part_files(spark, path) -> list[list[list[str]]]:
    """Return the records of each prediction part file, ordered by file name."""
    [directory] = get_prediction_table(spark, str(path)).folders()
    files = sorted(Path(directory).glob("part-*.csv"))
    parts = [list(csv.reader(file.read_text().splitlines())) for file in files]
    assert all(part[0] == ["Id", "WnvPresent"] for part in parts)
    return [part[1:] for part in parts]


def read_output_records(spark, path) -> list[list[str]]:
    return sum(read_part_files(spark, path), [])


def test_lines_are_numbered_across_splits_directories_and_encodings(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 500)]
    for directory in ("a", "b"):
        (tmp_path / directory).mkdir()
    (tmp_path / "a/x +%20é.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    (tmp_path / "b/x +%20é.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "b/packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))

    actual = sorted(read_lines(spark, f"{tmp_path}/*/*.csv*").collect())

    file_names = ["a/x +%20é.csv", "b/packed.csv.gz", "b/x +%20é.csv"]
    assert actual == [
        (name, *line) for name in file_names for line in enumerate(lines, start=1)
    ]


def test_each_rejected_line_has_a_rejection_reason(table, tmp_path):
    # Synthetic lines mapped to their expected rejection reason (None if valid).
    reasons = {
        "2015-06-01,1,2": None,
        "2015-06-01,1": "wrong field count",
        "": "wrong field count",
        '2015-06-01,"1,2': "broken quoting",
        "2015-06-31,1,2": "unreadable Date",
        "2015-06-01,M,2": "missing Latitude",
    }
    texts = ["Date,Latitude,Longitude", *reasons]
    lines = table(
        [("a.csv", *line) for line in enumerate(texts, 1)] + [("b.csv", 2, "x")],
        LINES_SCHEMA,
    )
    parsed = csv_layouts.HEADER_PARSERS.requests(lines)

    actual = dict(parsed.rejected.select("line_text", "reason").collect())
    assert actual.pop("x") == "no readable header"
    assert actual == {text: reason for text, reason in reasons.items() if reason}
    assert parsed.accepted.count() == 1

    strict_audit = Audit(str(tmp_path), strict=True)
    csv_layouts.HEADER_PARSERS.requests(lines.where("line_no <= 5")).quarantine(
        strict_audit, "misshapen"
    )
    with pytest.raises(DataQualityError):
        parsed.quarantine(strict_audit, "unreadable")


def test_prediction_files_are_sorted_and_fully_overwritten(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    scored = spark.range(100, -1, -1).selectExpr(
        "id AS request_id", "id / 100 AS probability"
    )

    write_probabilities(scored, str(tmp_path))
    assert len(read_part_files(spark, tmp_path)) > 1
    assert read_output_records(spark, tmp_path) == [
        [str(n), str(n / 100)] for n in range(101)
    ]

    write_decisions(scored, str(tmp_path), below=True, single_file=True)
    assert read_part_files(spark, tmp_path) == [
        [[str(n), str(n < 50)] for n in range(101)]
    ]


@pytest.fixture(scope="module")
def season(tmp_path_factory) -> Path:
    """Write the same cleaned tables as CSV and Parquet for the two default stations."""
    data_dir = tmp_path_factory.mktemp("season")
    synthetic_tables = awkward.generate_tables()

    def build_visits(table_name: str) -> list[tuple]:
        valid_rows = [
            row
            for row in synthetic_tables[table_name]
            if row[3] and row[6].strip() == row[6] != ""
        ]
        return [
            (
                row_id,
                *row[1:8],
                41.7 + row_id % 7 / 20,
                -87.9 + row_id % 3 / 10,
                8.0,
                *row[11:],
            )
            for row_id, row in enumerate(valid_rows, start=1)
        ]

    def clean_weather_values(row: tuple) -> list[str]:
        cells = ["M" if cell in awkward.EDGE_CASE_CELLS else cell for cell in row[3:]]
        return [*cells[:14], "  T" if cells[14] == "M" else cells[14], *cells[15:]]

    tables = {
        "weather": [
            (row_id, row_id % 2 + 1, row[2], *clean_weather_values(row))
            for row_id, row in enumerate(synthetic_tables["weather"], start=1)
        ],
        "trap_results": [
            (*row[:11], row[11] or 0, row[12] or 0)
            for row in build_visits("trap_results")
        ],
        "trap_requests": [
            (10 * row[0], *row[1:]) for row in build_visits("trap_requests")
        ],
    }
    awkward.write_data_dir(data_dir, tables)
    layouts = (
        csv_layouts.WEATHER_FIELDS,
        csv_layouts.RESULT_FIELDS,
        csv_layouts.REQUEST_FIELDS,
    )
    for (name, rows), fields in zip(tables.items(), layouts):
        records = [
            [field.header for field in fields],
            *(row[-len(fields) :] for row in rows),
        ]
        text = "\n".join([*map(awkward.csv_line, records), "a,ragged,line"])
        (data_dir / f"{name}.csv").write_text(text, encoding="utf-8")
    return data_dir


def make_inputs(data_dir: Path, file_format: str) -> Inputs:
    tables = ("weather", "trap_results", "trap_requests")
    return Inputs(
        *[f"{data_dir}/{name}.{file_format}" for name in tables],
        file_format=file_format,
    )


def build_cli_args(
    command: str, data_dir: Path, file_format: str, output: Path, *extra_args: str
) -> list[str]:
    paths = make_inputs(data_dir, file_format)
    results_args = [] if command == "score" else [f"--results={paths.results}"]
    input_args = [
        f"--weather={paths.weather}",
        f"--requests={paths.requests}",
        *results_args,
    ]
    return [
        command,
        *input_args,
        f"--file-format={file_format}",
        f"--output={output}",
        *extra_args,
    ]


def test_same_day_job_reads_csv_columns_by_position(spark, season, tmp_path):
    from_csv, from_parquet = (
        same_day.run(spark, make_inputs(season, file_format), str(tmp_path))
        .sort("result_id")
        .toPandas()
        for file_format in ("csv", "parquet")
    )
    pd.testing.assert_frame_equal(from_csv, from_parquet)
    rejected = StoredTable(spark, f"{tmp_path}/audit/rejected_weather_lines").read()
    assert rejected.select("file_name", "line_text").collect() == [
        ("weather.csv", "a,ragged,line")
    ]
    assert StoredTable(spark, f"{tmp_path}/auc").read().count() == 2


def test_saved_same_day_model_reproduces_training_scores(spark, season, tmp_path):
    paths = make_inputs(season, "parquet")
    # Requests assume a mosquito count of 1, so set that on every third result and reuse it as a request.
    results = pd.read_parquet(paths.results, dtype_backend="pyarrow")
    results.loc[::3, "num_mosquitos"] = 1
    results.to_parquet(tmp_path / "results")
    results[::3].rename(columns={"result_id": "request_id"}).to_parquet(
        tmp_path / "requests"
    )
    paths = replace(
        paths, results=f"{tmp_path}/results", requests=f"{tmp_path}/requests"
    )

    training_scores = same_day.run(spark, paths, str(tmp_path)).toPandas()
    reloaded_scores = scoring.run(
        spark, paths, f"{tmp_path}/later", model=f"{tmp_path}/model"
    ).toPandas()
    joined = training_scores.merge(
        reloaded_scores, left_on="result_id", right_on="request_id"
    )
    assert len(joined) > 10
    assert joined.probability_x.to_numpy() == approx(joined.probability_y.to_numpy())


def test_model_trained_on_csv_gives_same_scores_on_parquet(spark, season, tmp_path):
    assert main(build_cli_args("lagged", season, "csv", tmp_path, "--single-file")) == 0
    [csv_scores] = read_part_files(spark, tmp_path / "probabilities")

    assert (
        main(
            build_cli_args(
                "score", season, "parquet", tmp_path, f"--model={tmp_path}/model"
            )
        )
        == 0
    )
    assert read_output_records(spark, tmp_path / "probabilities") == csv_scores
    decisions = [
        [request_id, str(float(probability) > 0.5)]
        for request_id, probability in csv_scores
    ]
    assert read_output_records(spark, tmp_path / "decisions") == decisions

    options = (f"--model={tmp_path}/model", "--own-statistics")
    assert (
        main(build_cli_args("score", season, "parquet", tmp_path / "own", *options))
        == 0
    )
    rescaled_scores = read_output_records(spark, tmp_path / "own/probabilities")
    assert (
        list(dict(rescaled_scores)) == list(dict(csv_scores))
        and rescaled_scores != csv_scores
    )


def test_strict_mode_fails_before_writing_predictions(spark, season, tmp_path, caplog):
    assert main(build_cli_args("lagged", season, "parquet", tmp_path, "--strict")) == 1
    assert "repeated_station_days" in caplog.text
    assert not (tmp_path / "probabilities").exists()


def test_queries_can_be_listed_and_run_by_name(spark, season, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "calendar_parts" in capsys.readouterr().out
    assert (
        main(["query", "calendar_parts", str(season), f"--save={tmp_path}/parts"]) == 0
    )
    assert "iso_week" in pd.read_parquet(tmp_path / "parts")
