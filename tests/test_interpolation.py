"""Positions between known house numbers against a plain search, on made-up streets."""

import random

import pytest

from landledger.operators.geocode import interpolate


def test_positions_equal_a_plain_search(spark):
    random.seed(3)
    numbers = [str(n) for n in range(0, 60, 3)] + ["", "12A", "9" * 18, "9" * 19, "007"]
    missing = [(k, random.choice(numbers), random.choice(["OAK", "ELM", "NEW"]), "ST", "X", "Y", str(k)) for k in range(80)] + [(0, "7", "OAK", "ST", "X", "Y", "1")] * 2
    points = [(k, random.choice(numbers), random.choice([" oak", "Elm"]), "st", "x", "y", None, random.random(), random.random(), random.choice([0.5, 0.9])) for k in range(25)]

    def usable(text):
        return text.isdigit() and len(text) < 19

    want = []
    for key, text, street, *_ in missing:
        best = {}
        for k, number, name, *_, lat, lon, sure in points:
            if usable(number) and name.strip().upper() == street:
                best[int(number)] = max(best.get(int(number), (0, 0)), (sure, -k, lat, lon))
        n = int(text) if usable(text) else None
        low, high = max((m for m in best if n is not None and m <= n), default=None), min((m for m in best if n is not None and m >= n), default=None)
        if low is None or high is None:
            want.append((key, None, None, "unresolved", None))
        else:
            share = (n - low) / (high - low) if high > low else 0
            a, b = best[low], best[high]
            want.append((key, pytest.approx(a[2] + share * (b[2] - a[2])), pytest.approx(a[3] + share * (b[3] - a[3])), "interpolated", high - low))
    key = "house_number string, street_name string, street_type string, city string, state string, zip_code string"
    addresses = spark.createDataFrame(missing, f"address_key long, {key}")
    known = spark.createDataFrame(points, f"point_id long, {key}, latitude double, longitude double, confidence double")
    assert sorted(map(tuple, interpolate(addresses, known).collect()), key=lambda r: r[0]) == sorted(want, key=lambda r: r[0])
    assert {r["geocode_method"] for r in interpolate(addresses, known.limit(0)).collect()} == {"unresolved"}
