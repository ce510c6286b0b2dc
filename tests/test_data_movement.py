"""Test that plans over wide rows and weather data avoid unnecessary sorts and shuffles."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from trapcast.jobs import maintenance
from trapcast.operators import day_offsets, scaling
from trapcast.operators.peers import PeerGroups
from trapcast.plans import fill_errors, weather
from trapcast.runtime import repartition_by_row_count
from trapcast.schema import WEATHER_CELLS


@pytest.fixture(scope="module")
def reports(spark):
    """Build weather reports for four stations over 50 days in each of two summers."""
    return spark.range(0, 400, 1, 2).selectExpr(
        "id AS reading_id",
        "id % 4 AS station",
        "date_add(make_date(2011 + id div 200, 6, 1), int(id % 200 div 4)) AS obs_date",
        *(f"string(id) AS {name}" for name in WEATHER_CELLS),
    )


@pytest.fixture(scope="module")
def stations(spark):
    return spark.range(0, 4, 1, 1).selectExpr("id AS station", "id div 2 AS district")


@pytest.mark.parametrize("slots", [2**21, 3])
def test_prefilter_has_no_false_negatives_and_avoids_shuffle(
    reports, monkeypatch, capsys, slots
):
    monkeypatch.setattr(day_offsets, "_MASK_SLOTS", slots)
    df = reports.selectExpr("reading_id", "nullif(station, 0) AS station", "obs_date")
    splits = day_offsets.SiteDayPrefilter(df.filter("reading_id % 37 = 0")).split(df)
    candidate_ids, excluded_ids = (
        [row.reading_id for row in split.collect()] for split in splits
    )
    assert sorted(candidate_ids + excluded_ids) == list(range(400))
    assert set(candidate_ids) >= set(range(0, 400, 37))
    assert (len(candidate_ids) == 11) == (slots > 3)
    splits[1].explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_scaler_weights_shared_features_by_row_count(table):
    row_features = table([[[float(i)]] for i in range(4)], "features array<double>")
    shared_features = [(3, [1e9 + 1, 0.1, None, None]), (1, [1e9 + 5, 0.1, 7.0, None])]
    split = scaling.SplitFeatures(
        row_features,
        table(shared_features, "row_count long, features array<double>"),
        1,
    )
    scaler = scaling.FeatureScaler.fit(split, 5, fill_first=False)
    assert scaler.center[:4].tolist() == [1.5, 1e9 + 2, 0.1, 7]
    assert scaler.spread == pytest.approx([1.25**0.5, 3**0.5, 1, 1, 1], rel=1e-12)


def test_year_partitioned_table_uses_concurrent_file_writers(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    conf_values = []
    df = spark.range(0, 90, 1, 1).selectExpr("id", "int(2010 + id % 3) AS obs_year")
    save = type(df.write).save

    def spy_save(writer, *args, **kwargs):
        conf_values.extend(
            session.conf.get(conf_key, None) for session in (writer._spark, spark)
        )
        save(writer, *args, **kwargs)

    monkeypatch.setattr(type(df.write), "save", spy_save)
    stored = maintenance.year_partitioned_table(spark, str(tmp_path)).replace(df)
    assert conf_values == ["16", None] and spark.active() is spark
    assert sorted(stored.read().collect()) == df.collect()
    chunks = [
        pq.read_metadata(file).row_group(0).column(0)
        for file in tmp_path.rglob("*.parquet")
    ]
    assert [chunk.compression for chunk in chunks] == ["ZSTD"] * 3


def test_split_feature_moments_match_dense_moments_per_group(spark):
    df = spark.range(0, 200, 1, 2).selectExpr(
        "id % 2 AS source",
        "array(sin(id)) AS own",
        "array(rint(sqrt(id)), 0.1D, if(id < 90, NULL, rint(id / 50)), NULL) AS shared",
    )
    shared_df = (
        df.groupBy("source", "shared").count().toDF("source", "features", "row_count")
    )
    split = scaling.SplitFeatures(
        df.selectExpr("source", "own AS features"), shared_df, 1
    )
    dense_df = df.selectExpr("source", "concat(own, shared) AS features")
    actual, expected = (
        scaling.compute_feature_moments(features, ["source"])
        for features in (split, dense_df)
    )
    assert_same_rows(actual.toArrow(), expected.toArrow())


def test_gap_filling_small_districts_uses_one_shuffle(
    reports, stations, monkeypatch, capsys
):
    monkeypatch.setattr("trapcast.runtime._MOST_ROWS_PER_TASK", 50)
    epoch_day = (date(2011, 6, 10) - date(1970, 1, 1)).days
    filled = weather.build_gap_filled_readings(
        reports, PeerGroups(stations), [(epoch_day, epoch_day + 220)]
    )
    filled.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert sorted(row.tmax for row in filled.collect()) == list(range(36, 200))


def test_fill_errors_sort_only_bounded_partitions(
    reports, stations, monkeypatch, capsys
):
    monkeypatch.setattr(fill_errors, "materialize", lambda df: df)
    fill_errors.compare_fill_methods(reports, stations, ["tmax"]).explain()
    assert "Partial" not in capsys.readouterr().out
    repartition_by_row_count(reports, 50_000_000, "station").explain()
    assert ", 501), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_merge_joins_only_station_days_with_updates(reports, tmp_path, monkeypatch):
    joined_row_counts = []
    apply_updates = maintenance.apply_updates

    def spy_apply_updates(target_df, *args):
        joined_row_counts.append(target_df.count())
        return apply_updates(target_df, *args)

    monkeypatch.setattr(maintenance, "apply_updates", spy_apply_updates)
    updates = reports.filter("reading_id % 100 = 0").withColumnRenamed(
        "reading_id", "update_id"
    )
    stored = maintenance.open_weather_table(reports, str(tmp_path))
    outcomes = (
        maintenance.merge_weather_updates(stored, updates).groupBy("outcome").count()
    )
    assert joined_row_counts == [4] and dict(outcomes.collect()) == {
        "confirmed": 4,
        "kept": 396,
    }
