"""Learned estimates with Spark ML: next-quarter vacancy and sale prices.

Both models train and score as distributed Spark ML pipelines over features
built with DataFrame operations; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.operators.vacancy import SENTINEL_KEY, is_vacant, period_index

VACANCY_FEATURES = ["vacant_now", "vacant_prev", "vacant_streak", "vacant_share", "periods_seen",
                    "nostat_vacant_now", "general_nostat_now", "throwback_now", "drop_now"]


def vacancy_history_features(panel: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per (key, period) with features from the key's history up to and including that period.

    The panel is first reduced to one row per key and period, so each key's
    window holds at most one row per manifest period.
    """
    idx = (period_index(periods).select("start_date", "period_no"))
    def flag(c):
        return F.max(F.coalesce(F.col(c) == "Y", F.lit(False)).cast("int"))
    kp = (panel.filter(F.col("address_key").isNotNull() & (F.col("address_key") != SENTINEL_KEY))
          .groupBy("address_key", "start_date")
          .agg(F.max(is_vacant()).cast("int").alias("vacant_now"), flag("no_stat__vacant").alias("nostat_vacant_now"),
               flag("general_nostat_indicator").alias("general_nostat_now"),
               flag("throw_back_indicator").alias("throwback_now"), flag("drop_indicator").alias("drop_now"))
          .join(idx, "start_date"))
    w = Window.partitionBy("address_key").orderBy("period_no")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change_no = F.sum(F.when(F.col("vacant_now") != F.lag("vacant_now").over(w), 1).otherwise(0)).over(upto)
    feats = (kp.withColumn("vacant_prev", F.coalesce(F.lag("vacant_now").over(w), F.lit(0)))
             .withColumn("vacant_share", F.avg("vacant_now").over(upto))
             .withColumn("periods_seen", F.count(F.lit(1)).over(upto).cast("double"))
             .withColumn("_run", change_no))
    run_len = F.count(F.lit(1)).over(Window.partitionBy("address_key", "_run").orderBy("period_no")
                                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (feats.withColumn("vacant_streak", (run_len * F.col("vacant_now")).cast("double"))
            .withColumn("next_period_no", F.col("period_no") + 1).drop("_run"))


def vacancy_next_quarter(feats: DataFrame, periods: DataFrame) -> DataFrame:
    """``address_key, p_vacant``: probability of vacancy in the latest period, from history before it.

    ``feats`` comes from ``vacancy_history_features`` and is read several
    times, so pass it materialised. Training pairs each key's features in a
    period with its vacancy in the next manifest period, using only periods
    before the latest. Scored keys have rows in both the second-latest and
    latest periods; their features come from the second-latest period only.
    The fitted weights become a plain column expression.
    """
    latest_no = period_index(periods).agg(F.max("period_no")).first()[0]
    labels = feats.select("address_key", F.col("period_no").alias("next_period_no"), F.col("vacant_now").alias("label"))
    train = (feats.filter(F.col("next_period_no") < latest_no)
             .join(labels, ["address_key", "next_period_no"]).withColumn("label", F.col("label").cast("double")))
    assembled = VectorAssembler(inputCols=VACANCY_FEATURES, outputCol="features").transform(train).select("features", "label")
    model = LogisticRegression(maxIter=50, regParam=0.001).fit(assembled)
    in_latest = feats.filter(F.col("period_no") == latest_no).select("address_key")
    score = feats.filter(F.col("period_no") == latest_no - 1).join(in_latest, "address_key", "left_semi")
    log_odds = F.lit(float(model.intercept))
    for name, weight in zip(VACANCY_FEATURES, model.coefficients, strict=True):
        log_odds = log_odds + F.lit(float(weight)) * F.col(name)
    return score.select("address_key", (1 / (1 + F.exp(-log_odds))).alias("p_vacant"))


PRICE_CUTOFF = "2024-01-01"


def _price_features(sales: DataFrame) -> DataFrame:
    d = F.col("sale_date")
    return (sales.withColumn("t", F.year(d) + (F.dayofyear(d) - 1) / F.lit(366.0))
            .withColumn("log_price", F.log(F.col("amt_sale_price").cast("double")))
            .withColumn("lat", F.coalesce(F.col("latitude"), F.lit(0.0)))
            .withColumn("lon", F.coalesce(F.col("longitude"), F.lit(0.0)))
            .withColumn("has_xy", (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).cast("double"))
            .withColumn("pct", F.coalesce(F.col("pct_property_transferred"), F.lit(100.0)))
            .fillna("(none)", subset=["neighborhood", "property_class_code", "term_of_sale", "sale_instrument",
                                "sale_verification", "is_multi_parcel_sale"]))


def sale_price_model(sales: DataFrame, cutoff: str = PRICE_CUTOFF) -> DataFrame:
    """``sale_id, predicted_price`` for priced sales dated on or after ``cutoff``.

    A gradient-boosted tree model on log price, trained on earlier sales, with
    neighbourhood target encoding (training median of log price per
    neighbourhood), property class, sale terms, date, position and share
    transferred as features.
    """
    base = _price_features(sales.filter(F.col("sale_date").isNotNull() & (F.col("amt_sale_price") > 0)).distinct())
    train = base.filter(F.col("sale_date") < F.lit(cutoff).cast("date"))
    test = base.filter(F.col("sale_date") >= F.lit(cutoff).cast("date"))
    hood = train.groupBy("neighborhood").agg(F.percentile_approx("log_price", 0.5, 10000).alias("hood_level"),
                                             F.count(F.lit(1)).alias("hood_n"))
    overall = train.agg(F.percentile_approx("log_price", 0.5, 10000)).collect()[0][0]

    def encode(df):
        return (df.join(hood, "neighborhood", "left")
                .withColumn("hood_level", F.coalesce(F.col("hood_level"), F.lit(overall)))
                .withColumn("hood_n", F.coalesce(F.col("hood_n"), F.lit(0)).cast("double")))

    cats = ["property_class_code", "term_of_sale", "sale_instrument", "sale_verification", "is_multi_parcel_sale"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=["hood_level", "hood_n", "t", "lat", "lon", "has_xy", "pct"]
                                  + [f"{c}_oh" for c in cats], outputCol="features"))
    stages.append(GBTRegressor(labelCol="log_price", maxIter=60, maxDepth=4, stepSize=0.1, seed=7,
                               lossType="absolute"))
    model = Pipeline(stages=stages).fit(encode(train))
    scored = model.transform(encode(test))
    per_sale = scored.groupBy("sale_id").agg(F.avg("prediction").alias("_p"))
    return per_sale.select("sale_id", F.exp("_p").alias("predicted_price"))
