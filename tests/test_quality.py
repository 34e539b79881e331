import re

from landledger.operators.quality import duplicate_quarter_keys


def test_repeated_keys_count_distinct_rows_without_moving_them_whole(spark):
    rows = [(1, "Q1", "Y", "A", None), (1, "Q1", "Y", None, "A"), (1, "Q1", None, "A", None), (1, "Q1", "Y", "A", None),
            (2, "Q1", "Y", "A", "B"), (2, "Q2", "Y", "A", "B"), (None, "Q1", "Y", "A", "B"), (None, "Q1", "Y", "A", "B")]
    found = duplicate_quarter_keys(spark.createDataFrame(rows, "address_key long, start_date string, address_vacancy_indicator string, city_name string, county_name string"))
    assert [tuple(r) for r in found.collect()] == [(1, "Q1", 4, 3, 2)]
    assert not re.search(r"hashpartitioning\([^)]*city_name", found._jdf.queryExecution().executedPlan().toString())
