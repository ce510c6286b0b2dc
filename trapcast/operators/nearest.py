"""Exact nearest-site assignment without a cross join of points and sites.

If the site count is within the broadcast limit, the sites are broadcast as a search tree and the
input is not shuffled. Otherwise they are partitioned into tiles, and each distinct point is
searched only in the tiles that could contain its nearest site, using the same kind of tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from trapcast.functions.numeric import finite_sql
from trapcast.operators import box_tree
from trapcast.operators.joins import measured_join
from trapcast.operators.ordering import add_row_numbers
from trapcast.runtime import materialize_and_clean_up, materialize

# A search tree over this many sites takes about 50 MB.
MAX_BROADCAST_SITES = 500_000

# Per-task limits for the distributed search: exact for sites, approximate for points.
SITES_PER_TILE = 100_000
POINTS_PER_VISIT = 200_000

_NO_SITE = "CAST(NULL AS struct<distance: double, site: bigint>)"

# Sorted site ids, their coordinates as a 2 x n array, and the search tree over those coordinates.
_Tree = tuple[np.ndarray, np.ndarray, list[box_tree.Level]]


class NearestSiteIndex:
    """Reusable nearest-neighbour index over sites with integer ids.

    Sites without finite coordinates are ignored. With ``remember``, distributed search results are
    cached so that no point is searched twice. The cache lives as long as other intermediate files.
    """

    def __init__(
        self,
        sites: DataFrame,
        *,
        site_col: str = "station",
        coordinate_cols: tuple[str, str] = ("latitude", "longitude"),
        remember: bool = False,
        max_broadcast_sites: int = MAX_BROADCAST_SITES,
    ) -> None:
        self._site = site_col
        self._x, self._y = map(finite_sql, coordinate_cols)
        self._remember, self._lock = remember, Lock()
        self._answers: DataFrame | None = None
        valid_sites = sites.selectExpr(
            f"bigint({site_col}) AS site", f"{self._x} AS x", f"{self._y} AS y"
        )
        valid_sites = valid_sites.dropna()
        count = valid_sites.count()
        self._tiles, self._best = None, F.expr(_NO_SITE)
        if count > max_broadcast_sites:
            self._tiles = _TileIndex(valid_sites, count, max_broadcast_sites)
        elif count:
            self._best = _search_broadcast_tree(valid_sites)

    def attach(self, df: DataFrame, salt_by: str | None = None) -> DataFrame:
        """Add the nearest site's id and its ``squared_distance`` in raw coordinates.

        Ties go to the lowest id. Both columns are null if a row has no finite coordinates or there
        are no sites. ``salt_by`` names the row id column used to salt skewed join keys.
        """
        with_coords = df.selectExpr("*", f"{self._x} AS _x", f"{self._y} AS _y")
        if self._tiles:
            matches = self._search_tiles(
                with_coords.select("_x", "_y").dropna().distinct()
            )
            matched = measured_join(with_coords, matches, ["_x", "_y"], salt_by=salt_by)
        else:
            with_nearest = with_coords.withColumn("_best", self._best)
            matched = with_nearest.selectExpr(
                "*", "_best.site AS _site", "_best.distance AS _distance"
            )
        output_exprs = (f"_site AS {self._site}", "_distance AS squared_distance")
        return matched.selectExpr(*df.columns, *output_exprs)

    def _search_tiles(self, points: DataFrame) -> DataFrame:
        with self._lock:
            cached_matches = self._answers
            if cached_matches is not None:
                points = points.join(cached_matches, ["_x", "_y"], "left_anti")
                if points.isEmpty():
                    return cached_matches
            new_matches = materialize_and_clean_up(
                points.sparkSession, lambda: self._tiles.search(points)
            )
            matches = (
                new_matches
                if cached_matches is None
                else cached_matches.unionByName(new_matches)
            )
            self._answers = matches if self._remember else None
            return matches


class _TileIndex:
    """Spatial index that partitions sites into strips along x, and each strip into tiles along y.

    Only the tile bounding boxes and a bounded, evenly spaced sample of sites are broadcast. The
    distance to the nearest sampled site bounds the search radius, which prunes nearly all tiles.
    """

    def __init__(self, sites: DataFrame, count: int, max_sample_size: int) -> None:
        spark = sites.sparkSession
        sites_per_strip = SITES_PER_TILE * math.ceil(math.sqrt(count / SITES_PER_TILE))

        def assign_tiles() -> DataFrame:
            deduplicated = sites.groupBy("x", "y").agg(F.min("site").alias("site"))
            ranked_by_x = add_row_numbers(deduplicated, ["x", "y"], "rank", start=0)
            strips = ranked_by_x.selectExpr(
                "* EXCEPT (rank)", f"rank div {sites_per_strip} AS strip"
            )
            ranked_by_y = add_row_numbers(strips, ["strip", "y", "x"], "rank", start=0)
            return ranked_by_y.selectExpr(
                "* EXCEPT (strip)", f"rank div {SITES_PER_TILE} AS tile"
            )

        self._sites = materialize_and_clean_up(spark, assign_tiles)
        sampled_sites = self._sites.filter(
            f"rank % {math.ceil(count / max_sample_size)} = 0"
        ).toArrow()
        boxes = self._sites.groupBy("tile").agg(
            F.min("x"), F.min("y"), F.max("x"), F.max("y")
        )
        tile_bounds = np.array([box[1:] for box in sorted(boxes.collect())]).reshape(
            -1, 2, 2, 1
        )
        self._overview = spark.sparkContext.broadcast(
            (_build_tree(sampled_sites), tile_bounds)
        )

    def search(self, points: DataFrame) -> DataFrame:
        """Return the nearest ``_site`` and its ``_distance`` for each distinct ``(_x, _y)``."""
        broadcast_index = self._overview

        def find_candidate_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sample_tree, tile_bounds = broadcast_index.value
            for batch in batches:
                coords = _places(batch, "_x", "_y")
                _, squared_radius = _query_nearest(sample_tree, coords)
                point_indices = [
                    np.flatnonzero(
                        box_tree.squared_length(coords - coords.clip(*box))
                        <= squared_radius
                    )
                    for box in tile_bounds
                ]
                tile_ids = np.arange(len(tile_bounds)).repeat(
                    list(map(len, point_indices))
                )
                yield batch.take(np.concatenate(point_indices)).append_column(
                    "tile", pa.array(tile_ids)
                )

        point_tiles = materialize(
            points.mapInArrow(find_candidate_tiles, "_x double, _y double, tile bigint")
        )
        # Handle skew by replicating hot tiles and hashing their points across the replicas.
        replica_count = F.ceil(F.count("*") / POINTS_PER_VISIT)
        replicas_per_tile = point_tiles.groupBy("tile").agg(
            replica_count.alias("copies")
        )

        def group_by_replica(df: DataFrame, replica_expr: str) -> GroupedData:
            joined = df.join(F.broadcast(replicas_per_tile), "tile")
            return joined.selectExpr(*df.columns, f"{replica_expr} AS copy").groupBy(
                "tile", "copy"
            )

        grouped_points = group_by_replica(point_tiles, "pmod(xxhash64(_x, _y), copies)")
        grouped_sites = group_by_replica(
            self._sites, "explode(sequence(0L, copies - 1))"
        )
        schema = "_x double, _y double, _distance double, _site bigint"
        candidates = grouped_points.cogroup(grouped_sites).applyInArrow(
            _search_tile, schema
        )
        nearest = candidates.groupBy("_x", "_y").agg(
            F.expr("min(struct(_distance, _site)) AS best")
        )
        return nearest.select("_x", "_y", "best.*")


def _search_broadcast_tree(sites: DataFrame) -> Column:
    broadcast_tree = sites.sparkSession.sparkContext.broadcast(
        _build_tree(sites.toArrow())
    )

    @F.arrow_udf("distance double, site bigint")
    def nearest_site(x: pa.Array, y: pa.Array) -> pa.Array:
        complex_coords = x.to_numpy(zero_copy_only=False) + 1j * y.to_numpy(
            zero_copy_only=False
        )
        is_missing = np.isnan(complex_coords)
        unique_points, row_to_point = np.unique(
            np.where(is_missing, 0, complex_coords), return_inverse=True
        )
        site_ids, distances = _query_nearest(
            broadcast_tree.value, np.stack([unique_points.real, unique_points.imag])
        )
        return pa.StructArray.from_arrays(
            [distances[row_to_point], site_ids[row_to_point]],
            names=["distance", "site"],
            mask=pa.array(is_missing),
        )

    return nearest_site("_x", "_y")


def _search_tile(points: pa.Table, sites: pa.Table) -> pa.Table:
    site_ids, distances = _query_nearest(
        _build_tree(sites), _places(points, "_x", "_y")
    )
    return pa.table(
        {
            "_x": points["_x"],
            "_y": points["_y"],
            "_distance": distances,
            "_site": site_ids,
        }
    )


def _build_tree(sites: pa.Table) -> _Tree:
    sorted_sites = sites.sort_by("site")
    coords = _places(sorted_sites, "x", "y")
    return sorted_sites["site"].to_numpy(), coords, box_tree.build_tree(coords)


def _query_nearest(tree: _Tree, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    site_ids, coords, levels = tree
    indices, distances = box_tree.find_nearest(coords, levels, points)
    return site_ids[indices], distances


def _places(table: pa.Table | pa.RecordBatch, x_col: str, y_col: str) -> np.ndarray:
    return np.stack([table[x_col].to_numpy(), table[y_col].to_numpy()])
