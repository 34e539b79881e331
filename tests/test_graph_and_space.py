"""Fuzzy matching, clusters and radius search compared with brute force on small made-up inputs."""

import math
import random

from pyspark.sql import functions as F

from landledger.operators import linkage, spatial


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_matches_equal_brute_force(spark):
    rng = random.Random(3)
    names = ["OAK", "OAKS", "OK", "OAKLAND", "MILL", "MIL", "MILLS", "ASHFORD", "ASHFIELD", "CÔTE", "COTE", ""]
    addr = [(k, str(rng.choice([1, 2])), rng.choice(["", "E"]), rng.choice(names)) for k in range(40)]
    parc = [(f"P{k:03d}", str(rng.choice([1, 2])), rng.choice(["", "E"]), rng.choice(names), "ST") for k in range(40)]
    unmatched = spark.createDataFrame(addr, "address_key bigint, address_house_number string, "
                                            "address_direction string, address_street_name string")
    parcels = spark.createDataFrame(parc, "id string, normalized_house_number string, normalized_direction string, "
                                          "normalized_street_name string, normalized_street_type string")
    got = {r.address_key: (r.parcel_id, r.distance) for r in linkage.fuzzy_street_matches(unmatched, parcels).collect()}
    want = {}
    for k, hn, d, name in addr:
        if not name:
            continue
        best = None
        for pid, phn, pd, pname, _ in parc:
            if phn == hn and pd == d and pname:
                dist = _lev(name, pname)
                if 1 <= dist <= 2 and (best is None or (dist, pid) < best):
                    best = (dist, pid)
        if best:
            want[k] = (best[1], best[0])
    assert got == want


def test_variants_of_street_names_are_not_broadcast(spark):
    unmatched = spark.range(5).selectExpr("id AS address_key", "'7' AS address_house_number", "'' AS address_direction", "'ELMWOOD' AS address_street_name")
    parcels = spark.range(500).selectExpr("cast(id + 100 AS string) AS id", "'7' AS normalized_house_number", "'' AS normalized_direction",
                                          "'ELMWOOT' AS normalized_street_name", "'ST' AS normalized_street_type")
    found = linkage.fuzzy_street_matches(unmatched, parcels)
    names = linkage.near_names(unmatched.selectExpr("address_street_name AS a_name"), parcels.selectExpr("normalized_street_name AS p_name"), 2)
    for df in (found, names):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Generate" not in plan or "BroadcastExchange" not in plan
    assert {(r.address_key, r.parcel_id, r.distance) for r in found.collect()} == {(k, "100", 1) for k in range(5)}


def test_clusters_equal_union_find(spark):
    rng = random.Random(5)
    keys = [("1", "", "OAK"), ("2", "", "OAK"), ("1", "E", "MILL"), ("3", "", "ASH"), ("4", "", "ELM")]
    addr = [(k, *rng.choice(keys), "ST") for k in range(25)]
    parc = [(f"P{rng.randrange(12):02d}", *rng.choice(keys), "ST") for _ in range(25)]
    cols = "normalized_house_number string, normalized_direction string, normalized_street_name string, " \
           "normalized_street_type string"
    a = spark.createDataFrame(addr, "id bigint, " + cols)
    p = spark.createDataFrame(parc, "id string, " + cols)
    got = {(r.node_type, r.node_id): (r.cluster_id, r.cluster_size)
           for r in linkage.connected_clusters(a, p).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    edges = [(("address", str(k)), ("parcel", pid)) for k, *ka, _ in addr for pid, *kp, _ in parc if ka == kp]
    for u, v in edges:
        parent[find(u)] = find(v)
    nodes = {n for e in edges for n in e}
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    want = {}
    for members in comps.values():
        cid = min(n[1] for n in members if n[0] == "parcel")
        for n in members:
            want[n] = (cid, len(members))
    assert got == want


def test_neighbours_equal_brute_force(spark):
    rng = random.Random(11)
    pts = []
    for k in range(120):
        lat = 45.1 + rng.random() * 0.01
        lon = -93.6 + rng.random() * 0.01
        if k % 10 == 0 and pts:
            lat, lon = pts[-1][1], pts[-1][2]
        pts.append((k, lat, lon))
    vac = {k: rng.random() < 0.3 for k, _, _ in pts}
    points = spark.createDataFrame(pts, "address_key bigint, latitude double, longitude double")
    status = spark.createDataFrame([(k, v, True) for k, v in vac.items()], "address_key bigint, vacant boolean, "
                                                                            "in_latest boolean")
    got = {r.address_key: (r.neighbors, r.vacant_neighbors)
           for r in spatial.neighbours_within(points, status, 200.0).collect()}

    def hav(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        dp, dl = p2 - p1, math.radians(b[2] - a[2])
        h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(h)))
    want = {}
    for a in pts:
        if not vac[a[0]]:
            continue
        near = [b for b in pts if b[0] != a[0] and hav(a, b) <= 200.0]
        want[a[0]] = (len(near), sum(vac[b[0]] for b in near))
    assert got == want
