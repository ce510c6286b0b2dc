"""Test that streaming jobs match batch results regardless of arrival order or point of failure."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, run_sql, run_named_sql
from trapcast.queries import deliveries, streams
from trapcast.queries.catalog import QUERIES
from trapcast.runtime import run_concurrently
from trapcast.sources.store import StoredTable
from trapcast.streaming import traps, weather
from trapcast.streaming.job import (
    PartitionSpec,
    StreamJob,
    read_line_stream,
    read_table_stream,
)

DAY = date(2011, 6, 1)
NEXT_YEAR = date(2012, 6, 1)


@pytest.fixture
def stations(table):
    rows = [(1, 7, 0.0, 0.0), (2, 7, 5.0, 5.0)]
    return table(
        rows, "station bigint, district bigint, latitude double, longitude double"
    )


@pytest.fixture
def landing(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("landing")


def write_input_file(input_dir: Path, columns: list[str], *rows: tuple) -> None:
    arrow_table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
    pq.write_table(arrow_table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")


def write_weather_reports(input_dir: Path, *rows: tuple) -> None:
    write_input_file(input_dir, ["reading_id", "station", "obs_date", "tmax"], *rows)


def with_failure_after_batch(job: StreamJob, last_batch: int) -> StreamJob:
    """Return a job copy that fails after writing ``last_batch``, before the checkpoint commit."""

    def process(batch_df, batch_id):
        job.process(batch_df, batch_id)
        if batch_id == last_batch:
            raise RuntimeError("stopped by the test")

    return replace(job, process=process)


def test_all_streaming_queries_recover_from_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    query_names = [name for name in QUERIES if name.startswith("stream_")]
    original_start = StreamJob.start

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, awkward_dir, output=f"{tmp_path}/{name}").toArrow()

    def run_until_failure(name: str) -> None:
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_query(name)

    with monkeypatch.context() as patch:
        patch.setattr(
            StreamJob,
            "start",
            lambda job, **kwargs: original_start(
                with_failure_after_batch(job, 1), **kwargs
            ),
        )
        run_concurrently(
            spark, [partial(run_until_failure, name) for name in query_names]
        )
    for name, actual in zip(
        query_names,
        run_concurrently(spark, [partial(run_query, name) for name in query_names]),
    ):
        assert_same_rows(actual, run_named_sql(name, awkward_dir))

    assert len(query_names) == 7
    quarantine_df = StoredTable(
        spark, f"{tmp_path}/stream_weather_peer_filled/quarantine"
    ).read()
    unmatched_reports = run_sql(
        "SELECT * FROM weather ANTI JOIN stations USING (station)", awkward_dir
    )
    assert unmatched_reports.num_rows > 0
    assert_same_rows(
        quarantine_df.select(unmatched_reports.column_names).toArrow(),
        unmatched_reports,
    )


def test_late_row_rewrites_one_partition_and_file_count_stays_stable(
    spark, landing, tmp_path
):
    reports_df = read_table_stream(spark, str(landing), "weather")
    job = weather.build_current_weather_job(
        reports_df, str(tmp_path), PartitionSpec("week", 4)
    )
    write_weather_reports(
        landing,
        *[(0, station, day, "1") for station in range(40) for day in (DAY, NEXT_YEAR)],
    )
    partition_dirs = set(job.catch_up().table.folders())
    file_counts = []
    for reading_id in range(1, 5):
        write_weather_reports(landing, (reading_id, 7, DAY, "2"))
        assert (
            len(partition_dirs) == 8
            and len(partition_dirs - set(job.catch_up().table.folders())) == 1
        )
        file_counts.append(len(list((tmp_path / "weather").rglob("*"))))
    assert file_counts[1] == file_counts[2] == file_counts[3]
    assert job.result().selectExpr("count(*)", "sum(report_count)").first() == (80, 84)


def test_peer_fill_recovers_from_failure_between_table_writes(
    spark, stations, landing, tmp_path
):
    def build_job() -> StreamJob:
        reports_df = read_table_stream(spark, str(landing), "weather")
        return weather.build_peer_filled_weather_job(
            reports_df, stations, str(tmp_path)
        )

    write_weather_reports(landing, (5, 1, DAY, "80"), (6, 99, DAY, "1"))
    blocking_file = tmp_path / "weather"
    blocking_file.touch()
    with pytest.raises(StreamingQueryException):
        build_job().catch_up()
    assert StoredTable(spark, f"{tmp_path}/own_readings").exists()
    blocking_file.unlink()

    filled_df = (
        build_job().catch_up().result().select("station", "borrowed_row", "tmax")
    )
    assert sorted(filled_df.collect()) == [(1, False, 80), (2, True, 80)]
    assert StoredTable(spark, f"{tmp_path}/quarantine").read().count() == 1


def test_streaming_csv_validation_matches_batch_load(spark, table, tmp_path):
    # Synthetic files with carriage returns and a byte-order mark in edge-case positions.
    header = "Date,Latitude,Longitude,NumMosquitos,WnvPresent,Trap"
    record = "2015-6-1,1,2,5,0"
    files = {
        "quoted.csv": [header, f'{record},"two\rlines"'],
        "marked.csv": [f"\ufeff{header}", f"{record},plain"],
        "trailing.csv": [header, f'{record},"closed"\r', f"{record},open\r"],
    }
    lines = [
        (name, *line)
        for name, file_lines in files.items()
        for line in enumerate(file_lines, start=1)
    ]
    lines_df = table(lines, "file_name string, line_no bigint, line_text string")
    lines_df.write.parquet(f"{tmp_path}/results_csv.parquet")

    ledger = streams.stream_csv_ingest(
        spark, str(tmp_path), output=f"{tmp_path}/out"
    ).collect()
    batch_df = deliveries.load_results_csv(spark, str(tmp_path))
    streamed_df = (
        StoredTable(spark, f"{tmp_path}/out/results").read().select(batch_df.columns)
    )
    assert sorted(streamed_df.collect()) == sorted(batch_df.collect())
    assert sorted(row[:3] for row in ledger) == [
        ("marked.csv", 0, 1),
        ("quoted.csv", 1, 0),
        ("trailing.csv", 1, 1),
    ]


def test_imputed_values_track_corrections_until_station_reports(
    spark, stations, landing, tmp_path
):
    reports_df = read_table_stream(spark, str(landing), "weather")
    job = weather.build_peer_filled_weather_job(reports_df, stations, str(tmp_path))

    def ingest_and_collect(*rows: tuple) -> list[tuple]:
        write_weather_reports(landing, *rows)
        return sorted(
            job.catch_up().result().select("station", "borrowed_row", "tmax").collect()
        )

    assert ingest_and_collect((5, 1, DAY, "80"), (6, 99, NEXT_YEAR, "1")) == [
        (1, False, 80),
        (2, True, 80),
    ]
    assert ingest_and_collect((9, 1, DAY, "85")) == [(1, False, 85), (2, True, 85)]
    assert ingest_and_collect((7, 1, DAY, "60"), (1, 2, DAY, "70")) == [
        (1, False, 85),
        (2, False, 70),
    ]
    quarantine_df = StoredTable(spark, f"{tmp_path}/quarantine").read()
    assert [row.reading_id for row in quarantine_df.collect()] == [6]


def test_weather_joins_to_results_regardless_of_arrival_order(
    spark, stations, landing, tmp_path
):
    input_dirs = {name: landing / name for name in ("trap_results", "weather")}
    for input_dir in input_dirs.values():
        input_dir.mkdir()
    input_streams = [
        read_table_stream(spark, str(input_dir), name)
        for name, input_dir in input_dirs.items()
    ]
    job = weather.build_weather_join_job(*input_streams, stations, str(tmp_path))
    columns = ["result_id", "obs_date", "latitude", "longitude"]

    def run_and_collect() -> list[tuple]:
        return sorted(
            job.catch_up().result().select("result_id", "has_reading", "tmax").collect()
        )

    write_input_file(
        input_dirs["trap_results"], columns, (1, DAY, 0.1, 0.1), (2, DAY, None, 0.1)
    )
    assert run_and_collect() == [(1, False, None), (2, False, None)]
    write_weather_reports(
        input_dirs["weather"], (5, 1, DAY, "80"), (6, 1, NEXT_YEAR, "90")
    )
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        with_failure_after_batch(job, last_batch=1).catch_up()
    write_input_file(input_dirs["trap_results"], columns, (3, NEXT_YEAR, 0.1, 0.1))
    assert run_and_collect() == [(1, True, 80), (2, False, None), (3, True, 90)]


def test_files_are_ingested_exactly_once_after_failure_between_table_writes(
    spark, landing, tmp_path
):
    header = "WnvPresent,NumMosquitos,Date,Latitude,Longitude\n"
    (landing / "a.csv").write_text(header + "1,5,2015-6-1,1,2\n\n0,7,2015-6-1,1,2\n")
    job = traps.ingest_result_files(
        read_line_stream(spark, str(landing)), str(tmp_path)
    )

    blocking_file = tmp_path / "ledger"
    blocking_file.touch()
    with pytest.raises(StreamingQueryException):
        job.catch_up()
    blocking_file.unlink()
    (landing / "b.csv").write_text(header)

    ledger = sorted(job.catch_up().result().collect())
    assert ledger == [("a.csv", 2, 1, 1, 12), ("b.csv", 0, 0, 0, 0)]
    assert StoredTable(spark, f"{tmp_path}/results").read().count() == 2
    assert StoredTable(spark, f"{tmp_path}/quarantine").read().first().line_no == 3
