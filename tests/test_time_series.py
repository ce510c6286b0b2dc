"""Test gap filling and day offsets on small time series."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from trapcast.operators.day_offsets import attach_day_offsets, offset_date_filter
from trapcast.operators.fill import compute_column_means, fill_with_means, interpolate
from trapcast.operators.peers import PeerGroups
from trapcast.plans.observations import attach_same_day_readings

READINGS_SCHEMA = "station bigint, obs_date date, a double, b double"


def june(day: int) -> date:
    return date(2011, 6, day)


def test_interpolates_by_row_position_within_each_series(table):
    series = {
        "gaps": ([None, 10.0, None, None, 40.0, None], [None, 10, 20, 30, 40, 40]),
        "nothing known": ([None, None], [None, None]),
    }
    rows = [
        (name, position**3, value)
        for name, (values, _) in series.items()
        for position, value in enumerate(values)
    ]
    filled_df = interpolate(
        table(rows[::-1], "name string, at int, x double"), ["name"], "at", ["x"]
    )
    actual = sorted(filled_df.collect())
    for name, (_, expected) in series.items():
        assert [row.x for row in actual if row.name == name] == expected


@pytest.mark.parametrize("bound", [100, 1], ids=["window", "aggregation"])
def test_peer_fill_imputes_each_measure_within_same_group_and_day(table, bound):
    sites_df = table(
        [(1, 7), (2, 7), (3, 7), (4, 7), (5, 8)], "station bigint, district bigint"
    )
    peers = PeerGroups(sites_df, max_sites_per_window=bound)
    observed = [
        (3, 3.0, 30.0),
        (2, 2.0, None),
        (1, None, None),
        (5, None, 50.0),
        (99, 9.0, 9.0),
    ]
    rows = [(station, june(1), *values) for station, *values in observed] + [
        (3, june(2), 6.0, None)
    ]
    readings_df = table(rows, READINGS_SCHEMA)

    def index_by_station_day(df, *columns: str) -> dict:
        result_rows = df.select("station", F.day("obs_date"), *columns).collect()
        assert len({row[:2] for row in result_rows}) == len(result_rows)
        return {row[:2]: row[2:] for row in result_rows}

    expected_filled = {
        (1, 1): (2, 30),
        (2, 1): (2, 30),
        (3, 1): (3, 30),
        (5, 1): (None, 50),
    }
    expected_filled[3, 2] = (6, None)
    expected_added = {(4, 1): (2, 30)} | {
        (station, 2): (6, None) for station in (1, 2, 4)
    }
    assert (
        index_by_station_day(peers.fill_values(readings_df, ["a", "b"]), "a", "b")
        == expected_filled
    )
    filled_days_df = peers.fill_days(readings_df, ["a", "b"])
    assert (
        index_by_station_day(filled_days_df.filter("NOT borrowed_row"), "a", "b")
        == expected_filled
    )
    assert (
        index_by_station_day(filled_days_df.filter("borrowed_row"), "a", "b")
        == expected_added
    )

    estimates = index_by_station_day(
        peers.estimate(readings_df, ["a", "b"]), "a_estimate", "b_estimate"
    )
    assert (estimates[2, 1], estimates[3, 1], estimates[3, 2]) == (
        (3, 30),
        (2, None),
        (None, None),
    )


def test_mean_imputation_avoids_truncation_and_zero_fills_all_null_columns(table):
    df = table([(1, None), (2, None), (None, None)], "a int, b double")
    filled_df = fill_with_means(df, compute_column_means(df, ["a", "b"]))
    assert filled_df.collect() == [(1.0, 0.0), (2.0, 0.0), (1.5, 0.0)]


@pytest.mark.parametrize(
    "offsets",
    [[0], [-1, -2, -3], [-1, -3, -7, -14], [-2, -1, 0, 1, 2], [5, -70, 4, 3, 40, 5]],
)
def test_offsets_count_calendar_days(table, offsets):
    rng = random.Random(3)
    days = [date(1969, 11, 1) + timedelta(i) for i in range(130)]
    readings_by_key = {
        (station, day): [rng.random(), rng.choice([None, 1.0])]
        for station in (1, 2)
        for day in rng.sample(days, 90)
    }
    readings_df = table(
        [(*key, *values) for key, values in readings_by_key.items()], READINGS_SCHEMA
    )
    keys = [(station, day) for station in (1, 3, None) for day in days]
    keys_df = table(keys, "station int, obs_date date")

    filtered_readings_df = readings_df.filter(offset_date_filter(keys_df, offsets))
    result_rows = attach_day_offsets(
        keys_df, filtered_readings_df, offsets, ["a", "b"]
    ).collect()

    assert len(result_rows) == len(keys)
    for station, day, actual in result_rows:
        expected = [
            readings_by_key.get((station, day + timedelta(offset)), [None, None])
            for offset in offsets
        ]
        assert actual == expected


def test_offset_date_filter_handles_any_number_of_years(table):
    df = table([[date(year, 1, 1)] for year in range(1900, 2000)], "obs_date date")
    previous_day_df = df.withColumn("obs_date", F.date_sub("obs_date", 1))
    assert previous_day_df.filter(offset_date_filter(df, [-1])).count() == 100
    assert df.filter(offset_date_filter(df.limit(0), [-1])).isEmpty()


def test_rows_without_readings_are_dropped_or_raise(table):
    readings_df = table([(1, june(1), None, 2.0)], READINGS_SCHEMA)
    df = table([(1, june(1)), (1, june(2))], "station bigint, obs_date date")
    expected = [(1, june(1), True, None)]
    assert (
        attach_same_day_readings(df, readings_df, ["a"], "drop").collect() == expected
    )
    assert (
        attach_same_day_readings(df.limit(1), readings_df, ["a"], "fail").collect()
        == expected
    )
    with pytest.raises(Exception, match="no reading for station 1 on 2011-06-02"):
        attach_same_day_readings(df, readings_df, ["a"], "fail").count()
