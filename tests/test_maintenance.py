"""Test that table maintenance jobs are idempotent."""

from __future__ import annotations

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import assert_same_rows, run_named_sql
from trapcast.jobs.maintenance import year_partitioned_table
from trapcast.queries import sql, stored_tables


def test_append_new_results_is_idempotent(spark, awkward_dir, tmp_path):
    stored_tables.append_new_results(spark, awkward_dir, output=str(tmp_path))
    rerun_result = stored_tables.append_new_results(
        spark, awkward_dir, output=str(tmp_path)
    )
    assert_same_rows(
        rerun_result.toArrow(), run_named_sql("append_new_results", awkward_dir)
    )


def test_weather_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    stored_tables.weather_upsert(spark, awkward_dir, output=str(tmp_path))
    rerun_result = stored_tables.weather_upsert(
        spark, awkward_dir, output=str(tmp_path)
    ).toArrow()
    expected = run_named_sql("weather_upsert", awkward_dir)
    assert_same_rows(
        rerun_result.drop_columns("outcome"), expected.drop_columns("outcome")
    )
    assert set(rerun_result["outcome"].to_pylist()) == {"kept", "confirmed"}
