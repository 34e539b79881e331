"""What happened to parcels over time: who owned them, and when they were sold, fell vacant or were occupied again.

Parcel ids are compared and shown without trailing periods, as rolls and sales exports differ in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.operators.sequences import numbered
from landledger.operators.vacancy import SENTINEL_KEY, key_periods
from landledger.sources.scratch import stored


def parcel_stem(name: str = "parcel_id") -> Column:
    """A parcel id without trailing periods."""
    return F.rtrim(F.col(name), F.lit("."))


def party_name(name: str) -> Column:
    """A buyer's or seller's name in upper case, with one space for whatever lies between words; null gives ''."""
    return F.btrim(F.regexp_replace(F.upper(F.coalesce(name, F.lit(""))), r"[^\p{L}\p{Nd}]+", " "), F.lit(" "))


def _dated(sales: DataFrame) -> DataFrame:
    return sales.filter("parcel_id IS NOT NULL AND sale_date IS NOT NULL").withColumn("parcel_id", parcel_stem())


def ownership_history(sales: DataFrame) -> DataFrame:
    """One row per ownership, the longest run of a parcel's sales to one buyer.

    ``chain_break`` tells whether the seller was someone else than the owner before; null for a parcel's first ownership.
    Neighbouring sales meet by their numbers, so a parcel id that stands for very many sales is spread over all tasks.
    """
    order = ["sale_date", "sale_id", "buyer", "seller"]
    sold = _dated(sales).select("parcel_id", "sale_date", "sale_id", party_name("grantee").alias("buyer"), party_name("grantor").alias("seller")).distinct()
    sold = stored(numbered(sold, "parcel_id", order), "numbered-sales")
    before = sold.select("parcel_id", (F.col("number") + 1).alias("number"), F.col("buyer").alias("owner_before"))
    first = sold.join(before, ["parcel_id", "number"], "left").filter("owner_before IS NULL OR owner_before <> buyer")
    runs = stored(numbered(first.withColumnRenamed("number", "place"), "parcel_id", ["place"]).drop("group_size"), "ownerships")
    sizes = sold.filter("number = 1").select("parcel_id", "group_size")
    after = runs.select("parcel_id", (F.col("number") - 1).alias("number"), F.col("sale_date").alias("end_date"), F.col("place").alias("next_place"))
    return (runs.join(after, ["parcel_id", "number"], "left").join(sizes, "parcel_id")
            .select("parcel_id", F.col("number").cast("int").alias("ownership_no"), F.col("buyer").alias("owner"), F.col("sale_date").alias("start_date"), "end_date",
                    (F.coalesce("next_place", F.col("group_size") + 1) - F.col("place")).alias("n_sales"), F.col("seller").alias("bought_from"),
                    (F.col("owner_before") != F.col("seller")).alias("chain_break")))


def owner_holdings(sales: DataFrame, parcel_vacancy: DataFrame) -> DataFrame:
    """Per owner after each parcel's latest sale: parcels, those with vacant addresses, and the latest purchase.

    ``parcel_vacancy`` has ``parcel_id`` and ``n_vacant``. Parcels whose latest buyer has no name are left out.
    """
    latest = F.max(F.struct("sale_date", "sale_id", party_name("grantee").alias("owner")))
    owned = _dated(sales).groupBy("parcel_id").agg(latest.alias("last")).select("parcel_id", "last.owner", "last.sale_date").filter("owner <> ''")
    vacant = parcel_vacancy.filter("n_vacant > 0").select(parcel_stem().alias("parcel_id")).distinct().withColumn("is_vacant", F.lit(True))
    return (owned.join(vacant, "parcel_id", "left").groupBy("owner")
            .agg(F.count(F.lit(1)).alias("n_parcels"), F.count("is_vacant").alias("n_vacant"), F.max("sale_date").alias("last_purchase")))


def parcel_timeline(sales: DataFrame, links: DataFrame, panel: DataFrame) -> DataFrame:
    """One row per sale of a parcel and per change of one of its addresses between vacant and occupied.

    ``links`` has ``address_key`` and ``parcel_id``. ``vacant_addresses`` counts the parcel's vacant addresses after the day's
    events. It is summed over days, not events, so a parcel with very many sales fits in a task.
    """
    sold = (_dated(sales).select("parcel_id", "sale_date", "sale_id", "amt_sale_price").distinct()
            .selectExpr("parcel_id", "sale_date AS event_date", "'sale' AS event", "sale_id", "amt_sale_price AS price", "CAST(NULL AS BIGINT) AS address_key", "0 AS step"))
    linked = links.filter(F.col("address_key") != SENTINEL_KEY).select("address_key", parcel_stem().alias("parcel_id")).distinct()
    states = key_periods(panel.filter(F.col("address_key") != SENTINEL_KEY))
    before = F.lag("vacant", 1, False).over(Window.partitionBy("address_key").orderBy("start_date"))
    changes = (states.withColumn("before", before).filter("vacant <> before").join(linked, "address_key")
               .selectExpr("parcel_id", "start_date AS event_date", "IF(vacant, 'vacated', 'occupied') AS event", "CAST(NULL AS BIGINT) AS sale_id",
                           "CAST(NULL AS DECIMAL(14,2)) AS price", "address_key", "IF(vacant, 1, -1) AS step"))
    events = stored(sold.unionByName(changes), "parcel-events")
    days = events.groupBy("parcel_id", "event_date").agg(F.sum("step").alias("step"))
    vacant = days.select("parcel_id", "event_date", F.sum("step").over(Window.partitionBy("parcel_id").orderBy("event_date")).alias("vacant_addresses"))
    return events.drop("step").join(vacant, ["parcel_id", "event_date"])
