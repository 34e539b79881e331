"""Address-to-parcel linkage on normalised components.

Addresses and parcels are normalised to (house number, direction, street
name, street type). A match needs equal number, direction and name with
number and name non-empty; the street type is ignored. Each address keeps the
matching parcel with the lowest id; many addresses may share a parcel. The
link stacks the matches, the unmatched addresses and every parcel row whose id
no address kept, so both sides' leftovers stay visible.

Skew-safe plan: a building with many units and many split-lot parcels would
multiply rows in a plain join. Since each address keeps only the lowest
parcel id per component key, parcels are first reduced (partial aggregation)
to one row per key, and the join is then many-to-one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.functions.address import normalize, space_joined
from landledger.operators.components import connected_components
from landledger.sources.scratch import stored

COMPONENTS = ["house_number", "direction", "street_name", "street_type"]
MATCH_KEYS = ["house_number", "direction", "street_name"]
NORMALIZED = [f"normalized_{c}" for c in COMPONENTS]


def normalized(df: DataFrame, id_col: str, raw) -> DataFrame:
    """``id`` plus the four ``normalized_*`` components; blank addresses are dropped."""
    parsed = df.select(F.col(id_col).alias("id"), normalize(raw).alias("_n")).filter(F.col("_n").isNotNull())
    return parsed.select("id", *[F.col(f"_n.{c}").alias(f"normalized_{c}") for c in COMPONENTS])


def address_raw_text(addresses: DataFrame):
    return space_joined(F.col("street_num"), F.col("street_pre_directional"), F.col("street_name"),
                        F.col("street_suffix"))


def parcel_raw_text(parcels: DataFrame):
    return space_joined(F.col("street_number").cast("string"), F.col("street_prefix"), F.col("street_name"))


def normalize_addresses(addresses: DataFrame, key: str = "address_key") -> DataFrame:
    """Normalised components of collapsed addresses, keyed by the address key."""
    return normalized(addresses, key, address_raw_text(addresses))


def normalize_parcels(parcels: DataFrame) -> DataFrame:
    """Normalised components of every parcel row with address text; repeated rows stay repeated."""
    return normalized(parcels, "parcel_id", parcel_raw_text(parcels))


def matchable(norm: DataFrame) -> DataFrame:
    return norm.filter((F.col("normalized_house_number") != "") & (F.col("normalized_street_name") != ""))


def best_parcel_per_key(parcels_norm: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per match key: the lowest parcel id and that row's street type.

    Ties on the id (repeated parcel rows) take the smallest street type, so the
    choice is deterministic.
    """
    keys = keys or MATCH_KEYS
    cols = [f"normalized_{k}" for k in keys]
    best = F.min(F.struct(F.col("id"), F.col("normalized_street_type")))
    return (matchable(parcels_norm).groupBy(*cols).agg(best.alias("_best"))
            .select(*cols, F.col("_best.id").alias("parcel_id"),
                    F.col("_best.normalized_street_type").alias("parcel_street_type")))


def one_match_per_address(addresses_norm: DataFrame, parcels_norm: DataFrame) -> DataFrame:
    """Each matchable address with its chosen parcel (lowest id among component matches)."""
    cols = [f"normalized_{k}" for k in MATCH_KEYS]
    best = best_parcel_per_key(parcels_norm)
    return matchable(addresses_norm).join(best, cols, "inner")


LINK_COLUMNS = ["address_key", "address_house_number", "address_direction", "address_street_name",
                "address_street_type", "parcel_id", "parcel_house_number", "parcel_direction",
                "parcel_street_name", "parcel_street_type", "match_score"]


def _side(prefix: str, present: bool) -> list:
    if present:
        return [F.col(f"normalized_{c}").alias(f"{prefix}_{c}") for c in COMPONENTS]
    return [F.lit(None).cast("string").alias(f"{prefix}_{c}") for c in COMPONENTS]


def link(addresses_norm: DataFrame, parcels_norm: DataFrame) -> DataFrame:
    """Matches, unmatched addresses and parcel rows no address kept, stacked (11 columns)."""
    matches = one_match_per_address(addresses_norm, parcels_norm)
    matched = matches.select(
        F.col("id").alias("address_key"), *_side("address", True), "parcel_id",
        F.col("normalized_house_number").alias("parcel_house_number"),
        F.col("normalized_direction").alias("parcel_direction"),
        F.col("normalized_street_name").alias("parcel_street_name"),
        "parcel_street_type", F.lit(1.0).alias("match_score"))
    unmatched_addresses = (addresses_norm.join(matches.select(F.col("id").alias("_mid")),
                                               F.col("id").eqNullSafe(F.col("_mid")), "left_anti")
                           .select(F.col("id").alias("address_key"), *_side("address", True),
                                   F.lit(None).cast("string").alias("parcel_id"), *_side("parcel", False),
                                   F.lit(None).cast("double").alias("match_score")))
    kept_ids = matches.select(F.col("parcel_id").alias("_pid")).distinct()
    leftover_parcels = (parcels_norm.join(kept_ids, F.col("id") == F.col("_pid"), "left_anti")
                        .select(F.lit(None).cast("bigint").alias("address_key"), *_side("address", False),
                                F.col("id").alias("parcel_id"), *_side("parcel", True),
                                F.lit(None).cast("double").alias("match_score")))
    return matched.unionByName(unmatched_addresses).unionByName(leftover_parcels).select(*LINK_COLUMNS)


def link_summary(links: DataFrame) -> DataFrame:
    """One row: matched, unmatched-address and unmatched-parcel counts."""
    return links.agg(F.count_if(F.col("match_score").isNotNull()).cast("bigint").alias("matched"),
                     F.count_if(F.col("parcel_id").isNull()).cast("bigint").alias("unmatched_addresses"),
                     F.count_if(F.col("address_key").isNull()).cast("bigint").alias("unmatched_parcels"))


def link_by_zip(links: DataFrame, addresses: DataFrame, parcels: DataFrame) -> DataFrame:
    """Per zip code: linked addresses, those with a parcel, their share, and parcels that no address kept.

    Addresses and parcels each count for the zip code of their own table. A parcel id with rows in several zip codes
    counts in each.
    """
    sided = links.withColumn("leftover", F.col("match_score").isNull() & F.col("parcel_id").isNotNull())
    zips = addresses.select(F.col("address_key").alias("key"), "zip_code")
    found = (sided.filter("NOT leftover").join(zips, F.col("address_key").eqNullSafe(F.col("key")))
             .select("zip_code", F.lit(1).alias("address"), F.col("parcel_id").isNotNull().cast("int").alias("match"), F.lit(0).alias("unmatched")))
    roll = parcels.filter(normalize(parcel_raw_text(parcels)).isNotNull()).select("parcel_id", "zip_code").distinct()
    left = sided.filter("leftover").select("parcel_id", F.lit(1).alias("left")).distinct()
    rows = found.unionByName(roll.join(left, "parcel_id", "left")
                             .select("zip_code", F.lit(0).alias("address"), F.lit(0).alias("match"), F.coalesce("left", F.lit(0)).alias("unmatched")))
    counted = rows.groupBy("zip_code").agg(F.sum("address").alias("addresses"), F.sum("match").alias("matched"), F.sum("unmatched").alias("unmatched_parcels"))
    rate = F.when(F.col("addresses") > 0, F.col("matched") / F.col("addresses"))
    return counted.select("zip_code", "addresses", "matched", rate.alias("match_rate"), "unmatched_parcels")


def parcels_sharing_address(parcels_norm: DataFrame) -> DataFrame:
    """Match keys claimed by two or more distinct parcel ids, with the id the link keeps."""
    cols = [f"normalized_{k}" for k in MATCH_KEYS]
    ids = matchable(parcels_norm).select(*cols, "id").distinct()
    return (ids.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_parcels"), F.min("id").alias("chosen_parcel_id"))
            .filter(F.col("n_parcels") >= 2))


def parcel_duplicate_ids(parcels: DataFrame) -> DataFrame:
    """Parcel ids on two or more rows, with the number of distinct rows among them."""
    cols = parcels.columns
    per_row = parcels.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("parcel_id").agg(F.sum("_n").cast("bigint").alias("n_rows"),
                                             F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"))
            .filter(F.col("n_rows") >= 2))


def deletion_variants(col, max_edits: int):
    """Every string reachable from ``col`` by deleting up to ``max_edits`` characters (distinct)."""
    def drop_one(arr):
        return F.flatten(F.transform(arr, lambda s: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
            lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))))))
    level = F.array(col)
    out = level
    for _ in range(max_edits):
        level = F.array_distinct(drop_one(level))
        out = F.array_union(out, level)
    return out


def near_names(names: DataFrame, others: DataFrame, max_edits: int) -> DataFrame:
    """Distinct pairs ``a_name``-``p_name`` of street names 1..max_edits edits apart, with their ``distance``.

    Candidates are found with the symmetric-deletion method: two names within
    ``k`` edits share a string obtained by deleting at most ``k`` characters
    from each, so only near names meet. The exact Levenshtein distance then
    filters them. A name has many variants, which Spark's size estimate does
    not count; the merge join keeps it from broadcasting them.
    """
    a_var = names.select("a_name").distinct().withColumn("v", F.explode(deletion_variants(F.col("a_name"), max_edits)))
    p_var = others.select("p_name").distinct().withColumn("v", F.explode(deletion_variants(F.col("p_name"), max_edits)))
    return (a_var.join(p_var.hint("merge"), "v").select("a_name", "p_name").distinct()
            .withColumn("distance", F.levenshtein("a_name", "p_name"))
            .filter((F.col("distance") >= 1) & (F.col("distance") <= max_edits)))


def fuzzy_street_matches(unmatched: DataFrame, parcels_norm: DataFrame, max_edits: int = 2) -> DataFrame:
    """Unmatched addresses paired with parcels sharing number and direction, street name 1..max_edits edits away.

    Near names are looked for among the distinct street names, which are few
    beside the addresses and parcels that carry them. Each address is then
    joined by equal number, direction and near name. Parcels are first reduced
    to the lowest id per (number, direction, name), since each address keeps
    the nearest name and then the lowest id.
    """
    addr = stored(unmatched.filter((F.col("address_house_number") != "") & (F.col("address_street_name") != ""))
                  .select("address_key", F.col("address_house_number").alias("hn"), F.col("address_direction").alias("dir"),
                          F.col("address_street_name").alias("a_name")), "unmatched-addresses")
    parcels = (matchable(parcels_norm)
               .groupBy(F.col("normalized_house_number").alias("hn"), F.col("normalized_direction").alias("dir"),
                        F.col("normalized_street_name").alias("p_name"))
               .agg(F.min("id").alias("parcel_id")))
    names = stored(near_names(addr, parcels, max_edits), "near-names")
    cand = addr.join(names, "a_name").join(parcels, ["hn", "dir", "p_name"])
    best = cand.groupBy("address_key").agg(F.min(F.struct("distance", "parcel_id", "a_name", "p_name")).alias("_b"))
    return best.select("address_key", F.col("_b.parcel_id").alias("parcel_id"),
                       F.col("_b.a_name").alias("address_street_name"), F.col("_b.p_name").alias("parcel_street_name"),
                       F.col("_b.distance").cast("int").alias("distance"))


def connected_clusters(addresses_norm: DataFrame, parcels_norm: DataFrame) -> DataFrame:
    """Connected components of addresses and parcels joined by any candidate component match.

    Every (address, parcel) pair that matches on number, direction and name
    is an edge. Instead of emitting those pairs, each match key becomes a hub
    node linked to its parcels, and addresses follow their hub. That keeps the
    same components while the number of links stays linear. Only hubs with at
    least one address and one parcel count. A cluster is named by its lowest
    parcel id, as hubs come after parcels in the order of nodes.
    """
    cols = [f"normalized_{k}" for k in MATCH_KEYS]
    hub = F.concat_ws("\u0001", *[F.col(c) for c in cols]).alias("hub")
    a = matchable(addresses_norm).select(F.col("id").alias("address_key"), hub)
    p = matchable(parcels_norm).select(F.col("id").alias("parcel_id"), hub).distinct()
    live = p.join(a.select("hub").distinct(), "hub", "left_semi")

    def node(kind: int, name: str):
        return F.struct(F.lit(kind).alias("kind"), F.col(name).alias("name"))

    found = connected_components(live.select(node(0, "parcel_id").alias("a"), node(1, "hub").alias("b")))
    found = found.select("node.kind", "node.name", F.col("component.name").alias("cluster_id"))
    addresses = a.join(found.filter("kind = 1").select(F.col("name").alias("hub"), "cluster_id"), "hub")
    nodes = (addresses.select(F.lit("address").alias("node_type"), F.col("address_key").cast("string").alias("node_id"), "cluster_id")
             .unionByName(found.filter("kind = 0").select(F.lit("parcel").alias("node_type"), F.col("name").alias("node_id"), "cluster_id")))
    sizes = nodes.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return nodes.join(sizes, "cluster_id").select("node_type", "node_id", "cluster_id", "cluster_size")
