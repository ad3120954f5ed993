"""Exact nearest neighbours on a sphere.

Places become points of the unit sphere in space, where straight distances grow with those on
the ground and neither the poles nor the 180th meridian are special. Then

1. places at one spot are folded into one row with its least ids, so a spot shared by any
   number of places costs one row;
2. spots are sorted along a curve that keeps near ones together, and the neighbours on it
   bound how far away the ``k`` nearest can be at most;
3. each spot looks only into the cells of a cubic grid that its bound reaches. The grid
   is as fine as the bound is short: spots of a crowded city meet in cells of metres, a lone one in
   the ocean looks around in cells of thousands of kilometres.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0
# Cells of grid ``level`` are 4 / 4**level of the sphere's radius wide; the finest measure about 10 cm.
FINEST = 14
_CURVE_BITS = 20
# Rounding of coordinates near 1, some micrometres on the ground.
_SLACK = 1e-12


def nearest(places: DataFrame, key: str = "google_place_id", k: int = 5) -> DataFrame:
    """(key, rank, neighbour_id, distance_m): the ``k`` nearest other places of each place.

    ``latitude`` and ``longitude`` are in degrees; places where either is null, NaN or out of
    range take no part. Places at one spot rank by id. With fewer than ``k`` others, all
    are returned.
    """
    known = places.where("latitude between -90 and 90 and longitude between -180 and 180 and not isnan(latitude) and not isnan(longitude)")
    # 0.0 and -0.0 are one coordinate.
    known = known.select(F.col(key).alias("id"), *[(F.col(c) + F.lit(0.0)).alias(c) for c in ("latitude", "longitude")])
    spots = _with_least_ids(known, k + 1).checkpoint()
    bounded = _with_bounds(spots, k).checkpoint()
    others = _nearest_spots(bounded, k)
    around = others.groupBy("spot").agg(
        F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct(F.col("distance_m"), i.alias("id"))))).alias("around")
    )
    here = F.transform("ids", lambda i: F.struct(F.lit(0.0).alias("distance_m"), i.alias("id")))
    lists = spots.join(around, "spot", "left").select(
        "latitude", "longitude", F.array_sort(F.concat(here, F.coalesce("around", F.array().cast("array<struct<distance_m:double,id:string>>")))).alias("around")
    )
    found = known.join(lists, ["latitude", "longitude"])
    chosen = F.slice(F.filter("around", lambda n: n["id"] != F.col("id")), 1, k)
    ranked = found.select(F.col("id").alias(key), F.posexplode(chosen).alias("before", "near"))
    return ranked.select(key, (F.col("before") + 1).alias("rank"), F.col("near.id").alias("neighbour_id"), F.col("near.distance_m").alias("distance_m"))


def _with_least_ids(known: DataFrame, count: int) -> DataFrame:
    """One row per spot with its place in space and its ``count`` least ids."""
    rank = F.row_number().over(Window.partitionBy("latitude", "longitude").orderBy("id"))
    firsts = known.withColumn("rank", rank).where(F.col("rank") <= count)
    spots = firsts.groupBy("latitude", "longitude").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return spots.withColumns(point).withColumn("spot", F.struct("latitude", "longitude"))


def _with_bounds(spots: DataFrame, k: int) -> DataFrame:
    """Adds ``reach``, within which ``k`` other spots lie for certain, and the grid ``level`` that fits it."""

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch[["x", "y", "z"]].to_numpy()
            far = np.full((len(batch), 2 * k), 2.0)  # as far as the other side of the sphere
            for i in range(1, min(k, len(batch) - 1) + 1):
                apart = np.linalg.norm(points[i:] - points[:-i], axis=1)
                far[i:, 2 * i - 2], far[:-i, 2 * i - 1] = apart, apart
            reach = np.sort(far, axis=1)[:, k - 1] + _SLACK
            level = np.clip(np.floor(np.log(2 / reach) / np.log(4)), 0, FINEST)  # a cell is at least twice as wide
            yield batch.assign(reach=reach, level=level.astype("int32"))

    along = sum(
        (F.shiftleft(F.shiftright(((F.col(c) + 1) * (1 << (_CURVE_BITS - 1))).cast("long"), bit).bitwiseAND(F.lit(1)), 3 * bit + i)
         for i, c in enumerate("xyz") for bit in range(_CURVE_BITS)), F.lit(0).cast("long")
    )
    flat = spots.select("latitude", "longitude", "x", "y", "z", "ids", along.alias("along"))
    return flat.repartitionByRange("along").sortWithinPartitions("along").drop("along").mapInPandas(
        bound, "latitude double, longitude double, x double, y double, z double, ids array<string>, reach double, level int"
    )


def _cell(c: Column, level: Column) -> Column:
    return F.floor((c + 1) * F.pow(F.lit(4.0), level) / 4)


def _nearest_spots(spots: DataFrame, k: int) -> DataFrame:
    """(spot, distance_m, ids) of the ``k`` nearest other spots of each spot."""
    levels = [row.level for row in spots.select("level").distinct().collect()]  # at most FINEST + 1
    reached = spots
    for c in "xyz":
        ends = [_cell(F.col(c) + sign * F.col("reach"), F.col("level")) for sign in (-1, 1)]
        reached = reached.withColumn(f"cell_{c}", F.explode(F.sequence(*ends)))
    cells = ["level", "cell_x", "cell_y", "cell_z"]
    reached = reached.select(F.struct("latitude", "longitude").alias("spot"), "x", "y", "z", "reach", *cells)
    placed = spots.drop("level", "reach").withColumn("level", F.explode(F.array(*map(F.lit, levels))) if levels else F.lit(0))
    placed = placed.select(
        F.struct("latitude", "longitude").alias("other"), "ids", *[F.col(c).alias(f"other_{c}") for c in "xyz"], "level",
        *[_cell(F.col(c), F.col("level")).alias(f"cell_{c}") for c in "xyz"],
    )
    square = sum(((F.col(c) - F.col(f"other_{c}")) ** 2 for c in "xyz"), F.lit(0.0))
    pairs = reached.join(placed, cells).where((F.sqrt(square) <= F.col("reach") + _SLACK) & (F.col("spot") != F.col("other")))
    pairs = pairs.select("spot", "other", "ids", _metres(F.col("spot"), F.col("other")).alias("distance_m"))
    order = Window.partitionBy("spot").orderBy("distance_m", "other")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("spot", "distance_m", "ids")


def _metres(a: Column, b: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    lat_a, lat_b = F.radians(a["latitude"]), F.radians(b["latitude"])
    half = F.sin((lat_b - lat_a) / 2) ** 2 + F.cos(lat_a) * F.cos(lat_b) * F.sin(F.radians(b["longitude"] - a["longitude"]) / 2) ** 2
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
