"""Test the code paths for very large or skewed data by forcing them on small inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from trapcast.operators import joins
from trapcast.operators.nearest import NearestSiteIndex
from trapcast.operators.peers import PeerGroups
from trapcast.plans.weather import expand_to_stations, build_gap_filled_readings
from trapcast.schema import MEASURES


@pytest.fixture(autouse=True)
def everything_counts_as_too_large(monkeypatch):
    monkeypatch.setitem(
        NearestSiteIndex.__init__.__kwdefaults__, "max_broadcast_sites", 1
    )
    monkeypatch.setitem(PeerGroups.__init__.__kwdefaults__, "max_sites_per_window", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 10)
    monkeypatch.setattr(joins, "_SAMPLE_RATE", 0.5)


def partition_sizes(df: DataFrame) -> list[int]:
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def test_hot_location_does_not_skew_partitions(spark, configure):
    stations = spark.range(10).selectExpr(
        "id AS station", "100 * id AS latitude", "0 AS longitude"
    )
    df = spark.range(40_000).selectExpr(
        "id",
        "if(id % 10 = 0, 0D, double(id % 901)) AS latitude",
        "double(id % 10) AS longitude",
    )
    index = NearestSiteIndex(stations)
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "40"}
    )
    matched_df = index.attach(df, "id")
    sizes = partition_sizes(matched_df)
    assert sum(sizes) == 40_000 and max(sizes) < 2 * 40_000 / 40
    assert (
        matched_df.selectExpr(
            "count_if(station = ceil((latitude - 50) / 100))"
        ).first()[0]
        == 40_000
    )


def test_resent_reports_are_partially_deduplicated_before_shuffle(spark, capsys):
    reports = spark.range(3000).selectExpr(
        "id AS reading_id",
        "1L AS station",
        "date_add(DATE '2011-06-01', int(id % 3)) AS obs_date",
        *(f"string(id) AS {name}" for name in MEASURES),
    )
    stations = spark.range(1).selectExpr("1L AS station", "1L AS district")
    filled = build_gap_filled_readings(reports, PeerGroups(stations))
    filled.explain()
    assert re.search(r"WindowGroupLimit.*Partial", capsys.readouterr().out)
    assert sorted(row.tmax for row in filled.collect()) == [2997, 2998, 2999]


def test_large_district_does_not_skew_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    stations = spark.range(6000).selectExpr(
        "id AS station", "if(id < 5000, 0, id) AS district"
    )
    district_days = stations.selectExpr(
        "district", "explode(sequence(1, 20)) AS day"
    ).distinct()
    expanded = expand_to_stations(district_days, stations)
    sizes = partition_sizes(expanded)
    assert sum(sizes) == expanded.distinct().count() == 120_000
    assert max(sizes) < 2 * 120_000 / 8
