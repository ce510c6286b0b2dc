"""Test that streaming imputation shuffles each micro-batch once per output table."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from trapcast.operators.peers import PeerGroups
from trapcast.plans.weather import build_peer_filled_readings
from trapcast.schema import LAGGED_MEASURES
from trapcast.sources.store import StoredTable
from trapcast.streaming import job, weather


@pytest.mark.parametrize("largest_group", [100, 1], ids=["in place", "large districts"])
def test_peer_fill_reuses_write_shuffle_only_for_small_districts(
    spark, tmp_path, monkeypatch, capsys, largest_group
):
    monkeypatch.setitem(
        PeerGroups.__init__.__kwdefaults__, "max_sites_per_window", largest_group
    )
    stations = spark.range(0, 6, 1, 1).selectExpr(
        "id AS station", "id div 3 AS district"
    )
    reports = spark.range(0, 200, 1, 2).selectExpr(
        "id AS reading_id",
        "id % 5 AS station",
        "date_add(DATE '2011-06-20', int(id % 190 div 7)) AS obs_date",
        *(f"if(id % 3 = 0, 'M', string(id)) AS {name}" for name in LAGGED_MEASURES),
    )

    def explain_and_replace(
        table, df, batch_id, replace=StoredTable.replace_partitions
    ):
        df.explain()
        return replace(table, df, batch_id)

    monkeypatch.setattr(StoredTable, "replace_partitions", explain_and_replace)
    streaming_job = weather.build_peer_filled_weather_job(
        reports, stations, str(tmp_path), job.PartitionSpec("month", 2)
    )
    streaming_job.process(reports, 0)
    assert (capsys.readouterr().out.count("Exchange hashpartitioning") == 2) == (
        largest_group > 1
    )
    expected = build_peer_filled_readings(
        reports, PeerGroups(stations), LAGGED_MEASURES
    )
    assert_same_rows(
        streaming_job.result().drop("district").toArrow(), expected.toArrow()
    )
