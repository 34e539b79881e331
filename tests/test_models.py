from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from landledger.operators.vacancy import is_vacant
from landledger.plans import queries


def test_next_quarter_vacancy_is_ranked_well(spark, sf01):
    found = queries.vacancy_next_quarter_model(spark, sf01)
    panel = queries.load_snapshots(spark, sf01)
    latest = panel.agg(F.max("start_date")).first()[0]
    real = panel.filter(F.col("start_date") == latest).groupBy("address_key").agg(F.max(is_vacant()).cast("double").alias("label"))
    scored = found.join(real, "address_key").cache()
    assert scored.count() == found.count() > 0
    assert BinaryClassificationEvaluator(rawPredictionCol="p_vacant").evaluate(scored) > 0.85
    assert scored.agg(F.avg((F.col("p_vacant") - F.col("label")) ** 2)).first()[0] < 0.1
