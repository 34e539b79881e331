from landledger.plans import jobs, queries
from landledger.plans.inputs import Inputs
from landledger.sources.store import TableStore


def test_every_sales_line_is_loaded_or_quarantined(spark, sf01, scratch_dir):
    store = TableStore(spark, scratch_dir)
    result = jobs.load_valid_sales(spark, Inputs(spark, sf01), store)
    reasons = result.details["quarantined"]
    assert sum(reasons.values()) == store.read(jobs.QUARANTINE).count() > 0
    assert result.rows_reported + sum(reasons.values()) == queries.load_sales(spark, sf01).count()
    assert store.read(jobs.SALES).filter("sale_id IS NULL").count() == 0
    assert jobs.load_valid_sales(spark, Inputs(spark, sf01), store).rows_reported == 0
