"""Sales reports on a few made-up sales, with the expected rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from landledger.operators import sales

D = dt.date


@pytest.fixture(scope="module")
def sold(spark):
    period = (D(2020, 1, 1), D(2020, 12, 31))
    rows = [(1, "A.", D(2020, 1, 10), Decimal(100), "north", *period), (2, "A.", D(2020, 3, 10), Decimal(150), "north", *period),
            (3, "A.", D(2020, 3, 10), None, "north", *period), (4, "A.", D(2021, 1, 1), Decimal(90), None, *period),
            (5, "B", D(2019, 12, 30), Decimal(70), "south", *period), (5, "B", D(2019, 12, 30), Decimal(70), "south", *period),
            (6, None, None, Decimal(1), "south", *period), (7, "Z", D(2020, 5, 5), Decimal(0), "north", *period)]
    return spark.createDataFrame(rows, "sale_id long, parcel_id string, sale_date date, amt_sale_price decimal(14,2), neighborhood string, start_date date, end_date date")


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_repeat_sales_follow_date_and_id(sold):
    got = {r.sale_id: (r.previous_sale_id, r.price_change, r.days_between) for r in sales.repeat_sales(sold).collect()}
    assert got == {2: (1, Decimal(50), 60), 3: (2, None, 0), 4: (3, None, 297)}


def test_duplicates_and_dates_outside_the_period(sold):
    assert found(sales.duplicate_rows(sold)) == [(5, "B", D(2019, 12, 30), 2)]
    outside = [(r[0], r.side, r.days_outside) for r in sales.outside_period(sold).collect()]
    assert sorted(outside) == [(4, "after", 1), (5, "before", 2), (5, "before", 2)]


def test_parcels_missing_from_the_roll(spark, sold):
    roll = spark.createDataFrame([("A",), ("A..",), ("B",)], "parcel_id string")
    assert found(sales.unlinked_parcels(sold, roll)) == [(1, "A.", "A"), (2, "A.", "A"), (3, "A.", "A"), (4, "A.", "A"), (7, "Z", None)]


def test_yearly_summary(sold):
    got = {(r.sale_year, r.neighborhood): (r.n_sales, r.n_priced, r.total_price, r.median_price) for r in sales.by_year_neighborhood(sold).collect()}
    assert got == {(2020, "north"): (4, 3, 250, 100), (2021, None): (1, 1, 90, 90), (2019, "south"): (2, 2, 140, 70)}
