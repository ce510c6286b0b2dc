"""Test the broadcast and distributed nearest-site searches against brute force."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from trapcast.operators import box_tree, nearest
from trapcast.operators.nearest import NearestSiteIndex

SITES_SCHEMA = "station bigint, latitude double, longitude double"
POINTS_SCHEMA = "id bigint, latitude double, longitude double"

parametrize_search_strategies = pytest.mark.parametrize(
    "bound", [10_000, 20], ids=["broadcast", "distributed"]
)


def squared_distances(points: np.ndarray, sites: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return ((points[:, None] - sites) ** 2).sum(axis=2)


coordinate = st.integers(-3, 3).map(float) | st.floats(-1e200, 1e200)
places = st.lists(st.tuples(coordinate, coordinate), min_size=1, max_size=60).map(
    np.array
)


@settings(deadline=None, database=None)
@given(places, places)
def test_tree_finds_nearest_site_and_breaks_ties_by_index(sites, points):
    indices, distances = box_tree.find_nearest(
        sites.T, box_tree.build_tree(sites.T), points.T
    )
    pairwise_distances = squared_distances(points, sites)
    assert indices.tolist() == pairwise_distances.argmin(axis=1).tolist()
    assert distances.tolist() == pairwise_distances.min(axis=1).tolist()


@parametrize_search_strategies
def test_handles_clustered_tied_and_outlier_sites(table, monkeypatch, bound):
    monkeypatch.setattr(nearest, "SITES_PER_TILE", 7)
    monkeypatch.setattr(nearest, "POINTS_PER_VISIT", 40)
    rng = np.random.default_rng(1)
    lattice = rng.integers(0, 8, (100, 2))
    cluster = 3.3 + rng.normal(size=(60, 2)) * 1e-9
    sites = np.vstack([lattice, cluster, [[1e6, -1e6]]])
    outliers = [[1e9, 0], [1e200, 0]]
    points = np.vstack([rng.integers(-4, 24, (300, 2)) / 2, cluster + 1e-10, outliers])
    invalid_points = [(-1, None, 0.0), (-2, 0.0, nan), (-3, inf, 0.0)]

    index = NearestSiteIndex(
        table(
            [(-9, nan, 0.0), *[(i, *coords) for i, coords in enumerate(sites)]],
            SITES_SCHEMA,
        ),
        max_broadcast_sites=bound,
    )
    points_df = table(
        invalid_points + [(i, *coords) for i, coords in enumerate(points)],
        POINTS_SCHEMA,
    )
    actual = sorted(
        index.attach(points_df).select("id", "station", "squared_distance").collect()
    )

    pairwise_distances = squared_distances(points, sites)
    assert [row[1:] for row in actual[:3]] == [(None, None)] * 3
    assert [row[1:] for row in actual[3:]] == [
        *zip(pairwise_distances.argmin(1), pairwise_distances.min(1))
    ]


def test_preserves_rows_when_no_site_is_valid(table):
    index = NearestSiteIndex(table([(1, inf, 0.0)], SITES_SCHEMA))
    assert index.attach(table([(1, 0.0, 0.0)], POINTS_SCHEMA)).collect() == [
        (1, 0.0, 0.0, None, None)
    ]


def test_large_site_ids_keep_precision_alongside_null_coordinates(table):
    index = NearestSiteIndex(table([(2**62 + 1, 0.0, 0.0)], SITES_SCHEMA))
    actual = index.attach(
        table([(1, 3.0, 4.0), (2, None, None)], POINTS_SCHEMA).coalesce(1)
    ).collect()
    assert [row[3:] for row in actual] == [(2**62 + 1, 25.0), (None, None)]


def test_cached_points_are_not_searched_again(table, monkeypatch):
    sites_df = table([(1, 0.0, 0.0), (2, 9.0, 9.0)], SITES_SCHEMA)
    index = NearestSiteIndex(sites_df, remember=True, max_broadcast_sites=1)
    point_counts = []
    original_search = nearest._TileIndex.search

    def search_spy(tile_index, points_df):
        point_counts.append(points_df.count())
        return original_search(tile_index, points_df)

    monkeypatch.setattr(nearest._TileIndex, "search", search_spy)
    rows = [(1, 1.0, 1.0), (2, 8.0, 8.0), (3, 2.0, 2.0)]
    for size in (2, 3, 3):
        actual = sorted(index.attach(table(rows[:size], POINTS_SCHEMA)).collect())
        assert [row.station for row in actual] == [1, 2, 1][:size]
    assert point_counts == [2, 1]
