"""Spatial questions over located addresses: grid density and neighbours within a radius.

A key's point is its least (latitude, longitude) among its geocode rows with
both coordinates. The radius search is a grid join: points are bucketed into
cells at least one radius wide, each point is matched only against points in
its own and the eight surrounding cells, and the exact great-circle distance
filters the candidates. Points at the same position are first merged into one
weighted location, so a building with many units does not multiply pairs;
the join work then grows with the number of distinct nearby locations, not
with the square of a cell's population.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.functions.geometry import EARTH_RADIUS_M, haversine_m
from landledger.operators.components import connected_components
from landledger.sources.scratch import Scratch


def key_points(geocodes: DataFrame) -> DataFrame:
    """One point per key: the least (latitude, longitude) among rows with both coordinates."""
    located = geocodes.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                              & F.col("address_key").isNotNull())
    return (located.groupBy("address_key").agg(F.min(F.struct("latitude", "longitude")).alias("_p"))
            .select("address_key", F.col("_p.latitude").alias("latitude"), F.col("_p.longitude").alias("longitude")))


def grid_density(points: DataFrame, status: DataFrame, cell_degrees: float = 0.01) -> DataFrame:
    """Per grid cell: keys in the latest snapshot and those among them that are vacant."""
    cells = points.join(status.filter(F.col("in_latest")), "address_key")
    scale = 1.0 / cell_degrees
    return (cells.groupBy(F.floor(F.col("latitude") * scale).cast("bigint").alias("cell_lat"),
                          F.floor(F.col("longitude") * scale).cast("bigint").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("addresses"), F.count_if("vacant").cast("bigint").alias("vacant"))
            .filter(F.col("addresses") > 0))


def neighbours_within(points: DataFrame, status: DataFrame, radius_m: float = 200.0,
                      max_abs_latitude: float | None = None) -> DataFrame:
    """For each vacant key in the latest snapshot: other located keys (and vacant ones) within ``radius_m``.

    ``points`` has one point per key; only keys in the latest snapshot count.
    The longitude cell width is widened for the highest latitude present, so
    a cell is at least one radius wide everywhere.
    """
    live = points.join(status.filter(F.col("in_latest")).select("address_key", "vacant"), "address_key")
    if max_abs_latitude is None:
        max_abs_latitude = live.agg(F.max(F.abs("latitude"))).collect()[0][0] or 0.0
    lat_step = math.degrees(radius_m / EARTH_RADIUS_M) * 1.001
    cos_min = math.cos(math.radians(min(float(max_abs_latitude) + lat_step, 89.9)))
    lon_step = min(lat_step / cos_min, 360.0)

    spots = (live.groupBy("latitude", "longitude")
             .agg(F.count(F.lit(1)).alias("n_all"), F.count_if("vacant").cast("bigint").alias("n_vacant"))
             .withColumn("cy", F.floor(F.col("latitude") / lat_step).cast("bigint"))
             .withColumn("cx", F.floor(F.col("longitude") / lon_step).cast("bigint")))
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    around = (spots.select(F.col("latitude").alias("n_lat"), F.col("longitude").alias("n_lon"), "n_all", "n_vacant",
                           F.explode(offsets).alias("o"), "cy", "cx")
              .select("n_lat", "n_lon", "n_all", "n_vacant", (F.col("cy") + F.col("o.dy")).alias("cy"),
                      (F.col("cx") + F.col("o.dx")).alias("cx")))
    centres = spots.filter(F.col("n_vacant") > 0).select("latitude", "longitude", "cy", "cx")
    near = (centres.join(around, ["cy", "cx"])
            .filter(haversine_m(F.col("latitude"), F.col("longitude"), F.col("n_lat"), F.col("n_lon")) <= radius_m)
            .groupBy("latitude", "longitude")
            .agg(F.sum("n_all").alias("_all"), F.sum("n_vacant").alias("_vac")))
    vacant_keys = live.filter(F.col("vacant")).select("address_key", "latitude", "longitude")
    return (vacant_keys.join(near, ["latitude", "longitude"])
            .select("address_key", (F.col("_all") - 1).cast("bigint").alias("neighbors"),
                    (F.col("_vac") - 1).cast("bigint").alias("vacant_neighbors")))


#: Each cell of the cluster search is cut into this many parts along each axis.
PARTS = 8


def close_clusters(points: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """Keys linked by chains of neighbours at most ``radius_m`` apart: ``address_key, cluster_id, cluster_size``.

    ``points`` has one point per key. Clusters of one key are left out; others are named by their lowest key.

    Space is cut into cubes whose diagonal is the radius, so all points of a cube belong together without being compared.
    Two cubes near each other are linked as soon as two of their parts are close enough as a whole. Only where parts lie
    about one radius apart are their points compared. So dense places don't multiply pairs.
    """
    scratch = Scratch(points.sparkSession)
    reach = 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))  # the straight line through the ground
    part = reach / math.sqrt(3) / PARTS
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    spots = points.groupBy("latitude", "longitude").agg(F.min("address_key").alias("spot"))
    spots = spots.withColumns({f"p{a}": F.floor(v * EARTH_RADIUS_M / part) for a, v in axes.items()}).withColumns({f"c{a}": F.floor(F.col(f"p{a}") / PARTS) for a in axes})
    cube, place = [f"c{a}" for a in axes], [f"p{a}" for a in axes]
    cubes = scratch.store(spots.groupBy(*cube).agg(F.min("spot").alias("leader")), "cubes")
    spots = scratch.store(spots.join(cubes, cube), "spots")
    parts = scratch.store(spots.select("leader", *place).distinct(), "cube-parts")

    steps = [(x, y, z) for x in range(-2, 3) for y in range(-2, 3) for z in range(-2, 3) if (x, y, z) > (0, 0, 0)]
    offsets = F.explode(F.array(*[F.struct(*[F.lit(v).alias(a) for a, v in zip(axes, step, strict=True)]) for step in steps]))
    moved = cubes.select("*", offsets.alias("o")).select(F.col("leader").alias("a"), *[(F.col(f"c{a}") + F.col(f"o.{a}")).alias(f"c{a}") for a in axes])
    near = moved.join(cubes.withColumnRenamed("leader", "b"), cube).select("a", "b")

    def of(side: str, table: DataFrame) -> DataFrame:
        return table.select(*[F.col(c).alias(side if c == "leader" else f"{side}_{c}") for c in table.columns])

    def apart(change: int):  # least (-1) or greatest (1) distance of two parts
        return part * F.sqrt(sum(F.pow(F.greatest(F.abs(F.col(f"a_{c}") - F.col(f"b_{c}")) + change, F.lit(0)), 2) for c in place))

    pairs = near.join(of("a", parts), "a").join(of("b", parts), "b").filter(apart(-1) <= reach).withColumn("sure", apart(1) <= reach)
    pairs = scratch.store(pairs, "near-parts")
    sure = pairs.filter("sure").select("a", "b").distinct()
    ends = [F.col(f"{side}_{c}") for side in "ab" for c in ("latitude", "longitude")]
    open_pairs = pairs.join(sure, ["a", "b"], "left_anti")
    measured = (open_pairs.join(of("a", spots.select("leader", *place, "latitude", "longitude")), ["a", *[f"a_{c}" for c in place]])
                .join(of("b", spots.select("leader", *place, "latitude", "longitude")), ["b", *[f"b_{c}" for c in place]])
                .filter(haversine_m(*ends) <= radius_m).select("a", "b").distinct())
    found = connected_components(sure.union(measured).union(spots.select(F.col("leader").alias("a"), F.col("spot").alias("b"))))
    named = spots.select("latitude", "longitude", "spot").join(found.withColumnRenamed("node", "spot"), "spot", "left")
    keys = points.join(named, ["latitude", "longitude"]).select("address_key", F.coalesce("component", "spot").alias("cluster_id"))
    sizes = keys.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")).filter("cluster_size > 1")
    return keys.join(sizes, "cluster_id").select("address_key", "cluster_id", "cluster_size")
