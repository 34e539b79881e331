"""Geocoding against lookup tables, resumable against a target table.

The lookup key of an address is six components: house number; the
pre-directional, name and post-directional joined by single spaces; street
type; city; state; zip code. Both sides are compared after upper-casing,
collapsing spaces and trimming, with null read as ''.

Two lookup tiers are tried in order: the cache of earlier answers (latest
``cached_at``, then highest confidence, then lowest id wins among several
entries for one key) and the official address points (highest confidence,
then lowest id). A miss is ``'unresolved'`` with null coordinates.

Plan: each lookup table is first reduced to one row per key with partial
(map-side) aggregation, so the address side joins many-to-one and gains
exactly one row per address. Adaptive execution broadcasts a lookup side that
turns out small and splits a skewed key on the address side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions.address import joined_street, lookup_component
from landledger.functions.geometry import make_point

LOOKUP_KEY = ["house_number", "street_name", "street_type", "city", "state", "zip_code"]
GEOCODE_COLUMNS = ["address_key", "latitude", "longitude", "geocode_method", "confidence", "geom"]

CACHE = "cache"
ADDRESS_POINT = "address_point"
INTERPOLATED = "interpolated"
UNRESOLVED = "unresolved"


def geocodable(addresses: DataFrame) -> DataFrame:
    """Addresses with a key and a street name whose trimmed text is not ``PO BOX``."""
    return addresses.filter(F.col("address_key").isNotNull() & (F.trim(F.col("street_name")) != "PO BOX"))


def not_po_box(addresses: DataFrame) -> DataFrame:
    """Addresses whose trimmed street name is not ``PO BOX`` (null names excluded)."""
    return addresses.filter(F.trim(F.col("street_name")) != "PO BOX")


def address_lookup_key(addresses: DataFrame) -> DataFrame:
    """Add the six normalised lookup components (``lk_*``) to collapsed addresses."""
    street = joined_street(F.col("street_pre_directional"), F.col("street_name"),
                           F.col("street_post_directional"), sep=" ")
    parts = {"house_number": F.col("street_num"), "street_name": street, "street_type": F.col("street_suffix"),
             "city": F.col("city_name"), "state": F.col("state_code"), "zip_code": F.col("zip_code")}
    return addresses.withColumns({f"lk_{k}": lookup_component(v) for k, v in parts.items()})


def table_lookup_key(df: DataFrame) -> DataFrame:
    """Add the normalised lookup components (``lk_*``) to a cache or address-point table."""
    return df.withColumns({f"lk_{k}": lookup_component(F.col(k)) for k in LOOKUP_KEY})


LK = [f"lk_{k}" for k in LOOKUP_KEY]


def best_cache_entries(cache: DataFrame) -> DataFrame:
    """One cache entry per lookup key: latest ``cached_at``, then highest confidence, then lowest id."""
    rank = F.struct(F.col("cached_at"), F.col("confidence"), (-F.col("cache_id")).alias("neg_id"))
    value = F.struct("latitude", "longitude", "confidence", "cache_id")
    return (table_lookup_key(cache).groupBy(*LK).agg(F.max_by(value, rank).alias("_c"))
            .select(*LK, F.col("_c.latitude").alias("c_latitude"), F.col("_c.longitude").alias("c_longitude"),
                    F.col("_c.confidence").alias("c_confidence"), F.col("_c.cache_id").alias("c_id")))


def best_address_points(points: DataFrame) -> DataFrame:
    """One address point per lookup key: highest confidence, then lowest id."""
    rank = F.struct(F.col("confidence"), (-F.col("point_id")).alias("neg_id"))
    value = F.struct("latitude", "longitude", "confidence", "point_id")
    return (table_lookup_key(points).groupBy(*LK).agg(F.max_by(value, rank).alias("_p"))
            .select(*LK, F.col("_p.latitude").alias("p_latitude"), F.col("_p.longitude").alias("p_longitude"),
                    F.col("_p.confidence").alias("p_confidence")))


def resolve(candidates: DataFrame, cache: DataFrame, points: DataFrame | None = None) -> DataFrame:
    """Geocode each candidate address: cache first, then address points, else unresolved.

    Returns ``address_key, latitude, longitude, geocode_method, confidence, geom``,
    one row per candidate row. With ``points`` None only the cache is consulted.
    """
    keyed = address_lookup_key(candidates).select("address_key", *LK)
    out = keyed.join(best_cache_entries(cache), LK, "left")
    c_hit = F.col("c_latitude").isNotNull() | F.col("c_longitude").isNotNull() | F.col("c_id").isNotNull()
    if points is not None:
        out = out.join(best_address_points(points), LK, "left")
        p_hit = F.col("p_confidence").isNotNull()
        lat = F.when(c_hit, F.col("c_latitude")).when(p_hit, F.col("p_latitude"))
        lon = F.when(c_hit, F.col("c_longitude")).when(p_hit, F.col("p_longitude"))
        conf = F.when(c_hit, F.col("c_confidence")).when(p_hit, F.col("p_confidence"))
        method = F.when(c_hit, F.lit(CACHE)).when(p_hit, F.lit(ADDRESS_POINT)).otherwise(F.lit(UNRESOLVED))
    else:
        lat, lon, conf = (F.when(c_hit, F.col(c)) for c in ("c_latitude", "c_longitude", "c_confidence"))
        method = F.when(c_hit, F.lit(CACHE)).otherwise(F.lit(UNRESOLVED))
    return out.select("address_key", lat.alias("latitude"), lon.alias("longitude"), method.alias("geocode_method"),
                      conf.alias("confidence"), make_point(lon, lat).alias("geom"))


def pending(candidates: DataFrame, target: DataFrame | None, key: str = "address_key") -> DataFrame:
    """Candidates whose key has no row in ``target``; an absent target is an empty one."""
    if target is None:
        return candidates
    return candidates.join(target.select(F.col(key).alias("_tk")), F.col(key) == F.col("_tk"), "left_anti")


def geocode_pending(addresses: DataFrame, target: DataFrame | None, cache: DataFrame, points: DataFrame) -> DataFrame:
    """Rows to append: every geocodable address not yet in the target, resolved by both tiers."""
    return resolve(pending(geocodable(addresses), target), cache, points)


def kept_after_recovery(target: DataFrame) -> DataFrame:
    """Target rows kept by recovery: every method other than ``'unresolved'``, null included."""
    return target.filter(F.col("geocode_method").isNull() | (F.col("geocode_method") != UNRESOLVED))


def geocode_recovery(addresses: DataFrame, target: DataFrame, cache: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(kept, new)``: kept target rows and cache-only answers for every pending address."""
    kept = kept_after_recovery(target).select(*GEOCODE_COLUMNS)
    new = resolve(pending(geocodable(addresses), kept), cache)
    return kept, new


def backfill_geometry(target: DataFrame) -> DataFrame:
    """Fill a missing ``geom`` from both coordinates; existing points are never recomputed."""
    filled = F.coalesce(F.col("geom"), make_point(F.col("longitude"), F.col("latitude")))
    return target.withColumn("geom", filled)


def unresolvable(addresses: DataFrame, cache: DataFrame, points: DataFrame) -> DataFrame:
    """Geocodable addresses whose lookup key is in neither the cache nor the address points."""
    keyed = address_lookup_key(geocodable(addresses)).select("address_key", *LK)
    missing = (keyed.join(table_lookup_key(cache).select(*LK).distinct(), LK, "left_anti")
               .join(table_lookup_key(points).select(*LK).distinct(), LK, "left_anti"))
    return missing.select("address_key", *[F.col(f"lk_{k}").alias(k) for k in LOOKUP_KEY])


def interpolate(missing: DataFrame, points: DataFrame) -> DataFrame:
    """Estimated positions of ``unresolvable`` addresses, on the line between the nearest known house numbers of their street.

    The nearest numbers at or below, and at or above, the address's own are used, odd or even. House numbers are 1 to 18
    digits. Addresses without both neighbours stay unresolved. Each street is walked once over its distinct numbers, so
    many units or repeated points at one number make it no longer.
    """
    street = ["street_name", "street_type", "city", "state"]
    number = F.expr("IF(house_number RLIKE '^[0-9]{1,18}$', CAST(house_number AS BIGINT), NULL)")
    named = table_lookup_key(points).select(*[F.col(f"lk_{c}").alias(c) for c in ["house_number", *street]], "latitude", "longitude", "confidence", "point_id")
    spot = F.max_by(F.struct("number", "latitude", "longitude"), F.struct("confidence", -F.col("point_id")))
    known = named.withColumn("number", number).filter("number IS NOT NULL").groupBy(*street, "number").agg(spot.alias("spot"))
    wanted = missing.withColumn("number", number).select("address_key", *street, "number")
    asked = wanted.filter("number IS NOT NULL").select(*street, "number").distinct()
    walk = Window.partitionBy(*street)
    near = (asked.withColumn("asked", F.lit(True)).join(known, [*street, "number"], "full")
            .withColumn("a", F.last("spot", ignorenulls=True).over(walk.orderBy("number")))
            .withColumn("b", F.last("spot", ignorenulls=True).over(walk.orderBy(F.desc("number"))))
            .filter("asked AND a IS NOT NULL AND b IS NOT NULL").select(*street, "number", "a", "b", (F.col("b.number") - F.col("a.number")).alias("number_gap")))
    share = F.when(F.col("number_gap") > 0, (F.col("number") - F.col("a.number")) / F.col("number_gap")).otherwise(0.0)
    placed = [(F.col(f"a.{c}") + share * (F.col(f"b.{c}") - F.col(f"a.{c}"))).alias(c) for c in ("latitude", "longitude")]
    method = F.when(F.col("number_gap").isNotNull(), INTERPOLATED).otherwise(UNRESOLVED).alias("geocode_method")
    return wanted.join(near, [*street, "number"], "left").select("address_key", *placed, method, "number_gap")


def cache_conflicts(cache: DataFrame) -> DataFrame:
    """Lookup keys with two or more cache entries at different positions, and the entry used."""
    rank = F.struct(F.col("cached_at"), F.col("confidence"), (-F.col("cache_id")).alias("neg_id"))
    keyed = table_lookup_key(cache)
    per_point = keyed.groupBy(*LK, "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by(F.col("cache_id"), rank).alias("_best"),
        F.max(rank).alias("_rank"))
    per_key = per_point.groupBy(*LK).agg(
        F.sum("_n").cast("bigint").alias("n_entries"), F.count(F.lit(1)).cast("bigint").alias("n_points"),
        F.max_by(F.col("_best"), F.col("_rank")).alias("chosen_cache_id"))
    return (per_key.filter((F.col("n_entries") >= 2) & (F.col("n_points") >= 2))
            .select(*[F.col(f"lk_{k}").alias(k) for k in LOOKUP_KEY], "n_entries", "n_points", "chosen_cache_id"))


def method_summary(target: DataFrame) -> DataFrame:
    """Per method (null its own group): rows, distinct keys, coordinate and geometry completeness."""
    return target.groupBy("geocode_method").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("address_key").alias("distinct_keys"),
        F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).cast("bigint").alias("with_coordinates"),
        F.count_if(F.col("geom").isNotNull()).cast("bigint").alias("with_geom"),
        F.avg("confidence").alias("avg_confidence"))


def inconsistencies(target: DataFrame) -> DataFrame:
    """Target rows whose method, coordinates and geometry disagree, with the first reason found."""
    lat, lon, g, m = F.col("latitude"), F.col("longitude"), F.col("geom"), F.col("geocode_method")
    mismatch = g.isNotNull() & ~(g["x"].eqNullSafe(lon) & g["y"].eqNullSafe(lat) & g["srid"].eqNullSafe(F.lit(4326)))
    reason = (F.when(lat.isNull() != lon.isNull(), F.lit("partial_coordinates"))
              .when(mismatch, F.lit("geom_mismatch"))
              .when((m == UNRESOLVED) & (lat.isNotNull() | lon.isNotNull()), F.lit("unresolved_with_coordinates"))
              .when(m.isin(CACHE, ADDRESS_POINT) & lat.isNull() & lon.isNull(), F.lit("resolved_without_coordinates"))
              .when(m.isNull(), F.lit("null_method")))
    return (target.select("address_key", "latitude", "longitude", "geocode_method", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def coverage_by_zip(addresses: DataFrame, target: DataFrame) -> DataFrame:
    """Per zip code: geocodable addresses, those located in the target, and the share."""
    located = (target.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
               .select(F.col("address_key").alias("_lk")).distinct())
    cand = geocodable(addresses).select("address_key", "zip_code")
    flagged = cand.join(located, F.col("address_key") == F.col("_lk"), "left")
    return (flagged.groupBy("zip_code").agg(F.count(F.lit(1)).alias("addresses"),
                                            F.count_if(F.col("_lk").isNotNull()).cast("bigint").alias("located"))
            .withColumn("coverage", F.col("located") / F.col("addresses")))


def zip_centroids(points: DataFrame) -> DataFrame:
    """Per zip code (exact, null its own group): point count and mean position."""
    return points.groupBy("zip_code").agg(F.count(F.lit(1)).alias("n_points"),
                                          F.avg("latitude").alias("mean_latitude"),
                                          F.avg("longitude").alias("mean_longitude"))
