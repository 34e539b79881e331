"""Clusters, price levels and sales against plain versions, on made-up rows."""

import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from landledger.operators.price_index import repeat_sales_price_index
from landledger.operators.sequences import with_previous
from landledger.operators.spatial import close_clusters
from landledger.operators.vacancy import vacancy_around_sale

EARTH = 6371008.8


def metres(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * EARTH * math.asin(math.sqrt(h))


@pytest.mark.parametrize("latitude", [0.0, 43.1, -89.9995])
def test_clusters_equal_all_pairs(spark, latitude):
    random.seed(int(latitude))
    degree = math.degrees(1 / EARTH)
    east = degree / math.cos(math.radians(latitude))
    spots = [(latitude + random.uniform(0, 900) * degree, 179.999 + random.uniform(0, 900) * east) for _ in range(250)]  # scattered
    spots += [(latitude + random.uniform(3000, 3020) * degree, random.uniform(0, 20) * east) for _ in range(200)]  # one dense place
    spots += [(latitude + 5000 * degree, 49.9 * i * east) for i in range(60)]  # a long chain
    spots += [spots[0]] * 3 + [(latitude + 9000 * degree, 0.0)] * 2
    spots = [(a, (b + 180) % 360 - 180) for a, b in spots]
    parent = list(range(len(spots)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(spots)):
        for j in range(i):
            if metres(spots[i], spots[j]) <= 50:
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    members = defaultdict(list)
    for i in range(len(spots)):
        members[top(i)].append(i)
    want = {(i, group, len(m)) for group, m in members.items() if len(m) > 1 for i in m}
    points = spark.createDataFrame([(i, *p) for i, p in enumerate(spots)], "address_key long, latitude double, longitude double")
    assert {tuple(r) for r in close_clusters(points).collect()} == want
    assert close_clusters(points.limit(0)).count() == 0


def test_price_levels_equal_a_direct_fit(spark):
    random.seed(2)
    sales = [(f"p{random.randint(0, 60)}", i, date(random.choice([2001, 2002]), random.randint(1, 12), 5), random.choice([50, 80, 120, 0]), random.choice(["A", None])) for i in range(300)]
    sales += [("x", 900, date(2010, 1, 1), 100, "A"), ("x", 901, date(2011, 1, 1), 150, "A")]  # quarters no other sale links to
    sales += [sales[0], (None, 1, date(2001, 1, 1), 5, "A"), ("p1", 2, None, 5, "A")]
    table = spark.createDataFrame(sales, "parcel_id string, sale_id long, sale_date date, amt_sale_price int, neighborhood string")
    got = {(r["neighborhood"], r["quarter_start"]): r for r in repeat_sales_price_index(table).collect()}
    pairs, last = defaultdict(list), {}
    for parcel, number, day, price, place in sorted({s for s in sales if s[0] and s[2] and s[3] > 0}, key=lambda s: (s[0], s[2], s[1])):
        quarter = date(day.year, (day.month - 1) // 3 * 3 + 1, 1)
        if parcel in last and last[parcel][0] != quarter:
            pairs[place].append((last[parcel][0], quarter, math.log(price / last[parcel][1])))
        last[parcel] = (quarter, price)
    seen = 0
    for place, rows in pairs.items():
        quarters = sorted({q for a, b, _ in rows for q in (a, b)})
        matrix = np.array([[(q == b) - (q == a) for q in quarters] for a, b, _ in rows], dtype=float)
        level = dict(zip(quarters, np.linalg.lstsq(matrix, np.array([r for *_, r in rows]), rcond=None)[0], strict=True))
        for quarter in quarters:
            row = got[place, quarter]
            assert row["price_index"] == pytest.approx(100 * math.exp(level[quarter] - level[row["base_quarter"]]))
            assert row["n_pairs"] == sum(quarter in pair[:2] for pair in rows)
            seen += 1
    assert seen == len(got) and got["A", date(2011, 1, 1)]["base_quarter"] == date(2010, 1, 1)


def test_predecessors_of_one_large_group(spark):
    rows = spark.range(5000).selectExpr("'a' AS g", "CASE WHEN id > 0 THEN id END AS n").repartition(7)
    got = {r["n"]: r["previous"] for r in with_previous(rows, "g", ["n"], ["n"]).collect()}
    assert got[None] is None and got[1]["n"] is None and all(got[n]["n"] == n - 1 for n in range(2, 5000))


def test_vacancy_around_sales_equals_a_plain_count(spark):
    random.seed(8)
    periods = [(date(2020 + n // 4, n % 4 * 3 + 1, 1), date(2020 + n // 4, n % 4 * 3 + 3, 28)) for n in range(8) if n != 3]
    panel = [(key, *random.choice(periods), random.choice(["Y", "N", None])) for key in [0, 1, 2, 3, 4, None] for _ in range(9)]
    links = [(0, "a"), (1, "a"), (2, "a"), (3, "b"), (4, "c"), (None, "a")]
    sales = [(1, "a", date(2020, 5, 5)), (1, "a", date(2020, 5, 5)), (2, "a", date(2021, 3, 28)), (3, "b", date(2020, 11, 1)), (4, "b", date(2020, 1, 1)), (None, "b", date(2020, 1, 1))]
    want = defaultdict(lambda: [0, 0])
    for number, parcel, day in {s for s in sales if s[0]}:
        for sold in [i for i, (a, b) in enumerate(periods) if a <= day <= b]:
            for key in [k for k, p in links if p == parcel and k]:
                for i, period in enumerate(periods):
                    states = [s for k, a, b, s in panel if k == key and (a, b) == period]
                    if states:
                        want[i - sold][0] += 1
                        want[i - sold][1] += "Y" in states
    got = vacancy_around_sale(spark.createDataFrame(sales, "sale_id long, parcel_id string, sale_date date"), spark.createDataFrame(links, "address_key long, parcel_id string"),
                              spark.createDataFrame(panel, "address_key long, start_date date, end_date date, address_vacancy_indicator string"),
                              spark.createDataFrame(periods, "start_date date, end_date date"))
    assert {r["quarter_offset"]: [r["observations"], r["vacant"]] for r in got.collect()} == want
