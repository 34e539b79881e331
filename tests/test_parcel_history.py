"""Ownership, parcel events, links per zip code and quarter summaries against plain versions, on made-up rows."""

import random
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import groupby

import pytest

from landledger.operators.linkage import link, link_by_zip, normalize_addresses, normalize_parcels
from landledger.operators.parcel_history import owner_holdings, ownership_history, parcel_timeline
from landledger.operators.summaries import distinct_addresses, summarize_quarters, vacant_by_span

SALES = "parcel_id string, sale_id long, sale_date date, amt_sale_price decimal(14,2), grantee string, grantor string"
PANEL = "address_key long, zip_code string, start_date date, end_date date, address_vacancy_indicator string"
PERIODS = [(date(2020 + n // 4, n % 4 * 3 + 1, 1), date(2020 + n // 4, n % 4 * 3 + 3, 28)) for n in range(7)]


def low(value):
    """A sort key with nulls first."""
    return (value is not None, value if value is not None else 0)


def party(text):
    return re.sub(r"[\W_]+", " ", (text or "").upper()).strip()


@pytest.fixture(scope="module")
def sales():
    random.seed(4)
    names = ["Ann Lee", "ANN  LEE.", "Bob-Ray", "bob ray", "Żak", None, "--"]
    rows = [(random.choice(["1", "1.", "2..", "3", None]), random.choice([None, 1, 2, 3]), random.choice([None, *(date(2020, m, 1) for m in range(1, 13))]), None,
             random.choice(names), random.choice(names)) for _ in range(150)]
    return rows + rows[:9] + [("hot", n, date(2021, 1, 1 + n % 28), None, f"b{n // 3 % 2}", "b0") for n in range(400)]


def test_ownerships_equal_a_plain_walk(spark, sales):
    sold = sorted({(p.rstrip("."), d, i, party(b), party(s)) for p, i, d, _, b, s in sales if p and d}, key=lambda r: (r[0], r[1], low(r[2]), *r[3:]))
    want = []
    for parcel, rows in groupby(sold, key=lambda r: r[0]):
        runs = [list(g) for _, g in groupby(rows, key=lambda r: r[3])]
        for n, run in enumerate(runs):
            want.append((parcel, n + 1, run[0][3], run[0][1], runs[n + 1][0][1] if n + 1 < len(runs) else None, len(run), run[0][4],
                         run[0][4] != runs[n - 1][0][3] if n else None))
    table = spark.createDataFrame(sales, SALES)
    assert sorted(map(tuple, ownership_history(table).collect()), key=lambda r: r[:2]) == want
    assert ownership_history(table.limit(0)).count() == 0


def test_holdings_equal_a_plain_count(spark, sales):
    last = {}
    for p, i, d, _, b, _ in sales:
        if p and d:
            key = (d, low(i), party(b))
            last[p.rstrip(".")] = max(last.get(p.rstrip("."), key), key)
    want = defaultdict(lambda: [0, 0, date.min])
    for parcel, (day, _, owner) in last.items():
        if owner:
            want[owner] = [want[owner][0] + 1, want[owner][1] + (parcel in {"1", "hot"}), max(want[owner][2], day)]
    vacancy = spark.createDataFrame([("1", 2), ("1..", 1), ("2", 0), ("hot.", 1)], "parcel_id string, n_vacant long")
    got = owner_holdings(spark.createDataFrame(sales, SALES), vacancy).collect()
    assert {r["owner"]: [r["n_parcels"], r["n_vacant"], r["last_purchase"]] for r in got} == want


@pytest.fixture(scope="module")
def panel():
    random.seed(5)
    return [(random.choice([None, 0, *range(1, 9)]), random.choice(["5", "6", None]), *PERIODS[random.choice([0, 1, 2, 4, 5])], random.choice(["Y", "N", "y", None])) for _ in range(120)]


def test_parcel_events_equal_a_plain_walk(spark, sales, panel):
    links = [(None, "1"), (0, "1"), (1, "1."), (2, "1"), (3, "2"), (4, "unsold"), (5, "1")]
    want = [(p, d, "sale", i, None) for p, i, d in {(p.rstrip("."), i, d) for p, i, d, *_ in sales if p and d}]
    for key, parcel in links:
        state = False
        for start, _ in PERIODS:
            seen = [flag for k, _, s, _, flag in panel if k == key and s == start]
            if key and seen and ("Y" in seen) != state:
                state = not state
                want.append((parcel.rstrip("."), start, "vacated" if state else "occupied", None, key))
    step = {"sale": 0, "vacated": 1, "occupied": -1}
    want = [(*e, sum(step[o[2]] for o in want if o[0] == e[0] and o[1] <= e[1])) for e in want]
    got = parcel_timeline(spark.createDataFrame(sales, SALES), spark.createDataFrame(links, "address_key long, parcel_id string"), spark.createDataFrame(panel, PANEL))
    columns = ["parcel_id", "event_date", "event", "sale_id", "address_key", "vacant_addresses"]
    assert Counter(map(tuple, got.select(*columns).collect())) == Counter(want)


def test_spans_equal_distinct_counts(spark, panel):
    periods = spark.createDataFrame(PERIODS, "start_date date, end_date date")
    table = summarize_quarters(spark.createDataFrame(panel, PANEL))
    want = {}
    for a, (first, _) in enumerate(PERIODS):
        for last, _ in PERIODS[a:]:
            for code in ["5", "6", None]:
                keys = {k for k, z, s, _, flag in panel if k and z == code and first <= s <= last and flag == "Y"}
                if keys:
                    want[code, first, last] = len(keys)
    assert {tuple(r)[:3]: r[3] for r in vacant_by_span(table, periods).collect()} == want
    assert distinct_addresses(table).first()[0] == 9


def test_spans_of_many_addresses_are_close(spark):
    rows = spark.range(90_000).selectExpr("id % 60000 + 1 AS address_key", "'5' AS zip_code", "IF(id < 45000, DATE'2020-01-01', DATE'2020-04-01') AS start_date",
                                          "DATE'2020-12-31' AS end_date", "'Y' AS address_vacancy_indicator")
    got = {(r[1].month, r[2].month): r[3] for r in vacant_by_span(summarize_quarters(rows), rows.select("start_date")).collect()}
    assert got == {(1, 1): pytest.approx(45_000, rel=0.05), (1, 4): pytest.approx(60_000, rel=0.05), (4, 4): pytest.approx(45_000, rel=0.05)}


def test_links_by_zip_count_both_sides(spark):
    addresses = spark.createDataFrame([(1, "5", "10", "OAK"), (2, "5", "11", "OAK"), (None, None, "10", "OAK"), (3, "6", "", "ELM")],
                                      "address_key long, zip_code string, street_num string, street_name string").selectExpr("*", "'' AS street_pre_directional", "'' AS street_suffix")
    parcels = spark.createDataFrame([("a", 10, "OAK", "5"), ("b", 10, "OAK", "7"), ("b", 10, "OAK", "5"), ("b", 10, "OAK", "5"), ("c", None, " ", "8"), ("a", 10, "OAK", "9")],
                                    "parcel_id string, street_number long, street_name string, zip_code string").selectExpr("*", "'' AS street_prefix")
    links = link(normalize_addresses(addresses), normalize_parcels(parcels))
    got = {r[0]: tuple(r)[1:] for r in link_by_zip(links, addresses, parcels).collect()}
    assert got == {"5": (2, 1, 0.5, 1), None: (1, 1, 1.0, 0), "6": (1, 0, 0.0, 0), "7": (0, 0, None, 1), "9": (0, 0, None, 0)}
