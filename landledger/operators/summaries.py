"""Small summaries of each quarter that answer questions about any span of quarters.

A summary holds sketches of the distinct addresses of one quarter and zip code. Sketches can be merged, and an address that
is in both counts once, so the panel is read only once, when its quarter is new. With ``SKETCH_BITS`` of 14 a sketch takes at
most 8 KB and its estimates have a standard error below 1 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.operators.vacancy import SENTINEL_KEY, is_vacant

SKETCH_BITS = 14


def summarize_quarters(panel: DataFrame) -> DataFrame:
    """Per period and zip code: ``addresses`` and ``vacant``, sketches of all address keys and of the vacant ones.

    The sentinel key counts as an address, but never as a vacant one. ``has_vacant`` tells whether there was a vacant one.
    """
    vacant = is_vacant() & (F.col("address_key") != SENTINEL_KEY)
    return (panel.groupBy("start_date", "end_date", "zip_code")
            .agg(F.hll_sketch_agg("address_key", SKETCH_BITS).alias("addresses"),
                 F.hll_sketch_agg(F.when(vacant, F.col("address_key")), SKETCH_BITS).alias("vacant"),
                 F.coalesce(F.max(vacant), F.lit(False)).alias("has_vacant")))


def distinct_addresses(summaries: DataFrame) -> DataFrame:
    """One row: the estimated number of distinct address keys over all summarized quarters."""
    return summaries.agg(F.hll_sketch_estimate(F.hll_union_agg("addresses")).alias("distinct_keys"))


def vacant_by_span(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Per zip code and span of periods with a vacant address: how many addresses stood vacant at some time in it.

    ``periods`` has ``start_date``. Sketches are merged once for each first and last quarter with vacant addresses. Longer
    spans that add only quarters without any have the same result.
    """
    numbers = periods.select("start_date").distinct().withColumn("no", F.row_number().over(Window.orderBy("start_date")))
    last_no = F.lit(numbers.count())
    by_zip = Window.partitionBy("zip_code").orderBy("no")
    found = summaries.filter("has_vacant").join(numbers, "start_date").groupBy("zip_code", "no").agg(F.hll_union_agg("vacant").alias("vacant"))
    found = found.select("zip_code", "no", "vacant", F.lead("no").over(by_zip).alias("following"), F.struct((F.lag("no", 1, 0).over(by_zip) + 1).alias("low"), F.col("no").alias("high")).alias("start"))
    spans = found.withColumn("starts", F.collect_list("start").over(by_zip)).withColumn("start", F.explode("starts"))
    merged = F.hll_union_agg("vacant").over(Window.partitionBy("zip_code", "start").orderBy("no"))
    counted = spans.select("zip_code", "start", "no", "following", F.hll_sketch_estimate(merged).alias("vacant_addresses"))
    every = (counted.withColumn("first_no", F.explode(F.sequence("start.low", "start.high")))
             .withColumn("last_no", F.explode(F.sequence("no", F.coalesce(F.col("following") - 1, last_no)))))
    first, last = numbers.select(F.col("no").alias("first_no"), F.col("start_date").alias("first_quarter")), numbers.select(F.col("no").alias("last_no"), F.col("start_date").alias("last_quarter"))
    return every.join(first, "first_no").join(last, "last_no").select("zip_code", "first_quarter", "last_quarter", "vacant_addresses")
