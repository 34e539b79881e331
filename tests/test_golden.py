"""Hand-worked cases for the rules that decide results: parsing, spells, linkage, incremental work."""

import datetime as dt

from pyspark.sql import functions as F

from landledger.functions.address import normalize, split_direction
from landledger.operators import geocode as geo
from landledger.operators import linkage
from landledger.operators.history import collapse_entities, collapse_spells
from landledger.sources.delimited import split_csv

D = dt.date


def test_split_direction(spark):
    df = spark.createDataFrame([("E JEFFERSON",), ("W GRAND RIVER",), ("E",), ("NE OAK",), (None,)], "name string")
    d, r = split_direction(F.col("name"))
    got = [tuple(x) for x in df.select(d, r).collect()]
    assert got == [("E", "JEFFERSON"), ("W", "GRAND RIVER"), ("", "E"), ("", "NE OAK"), ("", "")]


def test_normalize_rules(spark):
    rows = [("10 E OAK ST",), ("10 EAST OAK STREET",), ("10 east oak st.",), ("  10  E.  OAK   ST ",),
            ("OAK ST",), ("20 MILL AVE",), ("5 NORTH",), ("7 N",), ("9 CÔTE-MEADOWS AV",), (" . ",), (None,)]
    df = spark.createDataFrame(rows, "raw string").select(normalize(F.col("raw")).alias("n"))
    got = [None if r.n is None else tuple(r.n) for r in df.collect()]
    assert got[0] == ("10", "E", "OAK", "ST")
    assert got[1] == got[0] and got[2] == got[0] and got[3] == got[0]
    assert got[4] == ("", "", "OAK", "ST")
    assert got[5] == ("20", "", "MILL", "AVE")
    assert got[6] == ("5", "", "NORTH", "")   # a lone compass word stays the name
    assert got[7] == ("7", "", "N", "")
    assert got[8] == ("9", "", "CÔTE MEADOWS", "AVE")
    assert got[9] is None and got[10] is None


def test_split_csv_quotes(spark):
    # made up for the test
    line = 'a,"b, c","say ""hi""",,last'
    got = spark.createDataFrame([(line,)], "line string").select(split_csv(F.col("line"))).collect()[0][0]
    assert got == ["a", "b, c", 'say "hi"', "", "last"]


def _panel(spark, rows):
    schema = "address_key bigint, start_date date, end_date date, address_vacancy_indicator string, street_num string"
    df = spark.createDataFrame(rows, schema)
    from landledger.operators.history import ADDRESS_COLUMNS, CARRIED_COLUMNS, TRACKED_COLUMNS
    types = {"walk_sequence": "bigint", "simplify_address_count": "bigint"}
    for c in ADDRESS_COLUMNS + TRACKED_COLUMNS + CARRIED_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(types.get(c, "string")))
    return df


def q(y, n):
    start = D(y, 3 * n - 2, 1)
    end = D(y, 3 * n, 31 if n in (1, 4) else 30)
    return start, end


def test_spells_gap_bridged_and_state_returns(spark):
    rows = [(1, *q(2022, 1), "N", None), (1, *q(2022, 2), "N", None), (1, *q(2022, 3), "Y", None),
            (1, *q(2023, 1), "Y", None), (1, *q(2023, 2), "N", None)]
    got = sorted((r.start_date, r.end_date, r.address_vacancy_indicator)
                 for r in collapse_spells(_panel(spark, rows)).collect())
    assert got == [(D(2022, 1, 1), D(2022, 6, 30), "N"), (D(2022, 7, 1), D(2023, 3, 31), "Y"),
                   (D(2023, 4, 1), D(2023, 6, 30), "N")]


def test_spells_null_is_a_state(spark):
    rows = [(1, *q(2022, 1), None, None), (1, *q(2022, 2), None, None), (1, *q(2022, 3), "Y", None)]
    got = sorted((r.start_date, r.address_vacancy_indicator) for r in collapse_spells(_panel(spark, rows)).collect())
    assert got == [(D(2022, 1, 1), None), (D(2022, 7, 1), "Y")]


def test_spells_duplicate_quarter_merges(spark):
    rows = [(1, *q(2022, 1), "N", None), (1, *q(2022, 2), "N", None), (1, *q(2022, 2), "Y", None),
            (1, *q(2022, 3), "Y", None)]
    got = sorted((r.start_date, r.end_date, r.address_vacancy_indicator)
                 for r in collapse_spells(_panel(spark, rows)).collect())
    assert got == [(D(2022, 1, 1), D(2022, 3, 31), "N"), (D(2022, 4, 1), D(2022, 9, 30), "N")]


def test_entity_collapse_takes_independent_minimums(spark):
    rows = [(1, *q(2022, 1), None, "9"), (1, *q(2022, 2), None, "10")]
    df = _panel(spark, rows).withColumn("street_name", F.when(F.col("street_num") == "9", "ASH").otherwise("OAK"))
    r = collapse_entities(df).collect()[0]
    assert (r.street_num, r.street_name) == ("10", "ASH")


def test_spells_ignore_partitioning(spark):
    rows = [(k, *q(2022, n), "Y" if (k + n) % 3 == 0 else "N", None) for k in range(20) for n in (1, 2, 3, 4)]
    panel = _panel(spark, rows)
    a = collapse_spells(panel)
    b = collapse_spells(panel.repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_link_reconciles_both_sides(spark):
    addresses = spark.createDataFrame(
        [(1, "10 E OAK ST"), (2, "10 E OAK ST"), (3, "10 OAK ST"), (4, "OAK ST"), (5, "20 MILL AVE")],
        "address_key bigint, raw string")
    parcels = spark.createDataFrame(
        [("A", "10 EAST OAK STREET"), ("B", "10 E OAK"), ("C", "20 MILL ST"), ("D", "OAK"), ("E", None)],
        "parcel_id string, raw string")
    a = linkage.normalized(addresses, "address_key", F.col("raw"))
    p = linkage.normalized(parcels, "parcel_id", F.col("raw"))
    links = linkage.link(a, p)
    summary = linkage.link_summary(links).collect()[0]
    assert (summary.matched, summary.unmatched_addresses, summary.unmatched_parcels) == (3, 2, 2)
    assert links.count() == 7
    pairs = {(r.address_key, r.parcel_id) for r in links.collect()}
    assert {(1, "A"), (2, "A"), (5, "C"), (3, None), (4, None), (None, "B"), (None, "D")} == pairs


GEOCODE_SCHEMA = ("address_key bigint, latitude double, longitude double, geocode_method string, confidence double, "
                  "geom struct<x:double,y:double,srid:int>")


def test_recovery_drops_unresolved_and_retries_from_cache(spark):
    addresses = spark.createDataFrame(
        [(k, D(2022, 1, 1), D(2022, 3, 31), str(k), None, "OAK", None, "ST", "LAKEMONT", "LK", "57100")
         for k in (1, 2, 3, 4)],
        "address_key bigint, start_date date, end_date date, street_num string, street_pre_directional string, "
        "street_name string, street_post_directional string, street_suffix string, city_name string, "
        "state_code string, zip_code string")
    target = spark.createDataFrame([(1, 1.0, 2.0, "cache", 0.9, None), (2, None, None, "unresolved", None, None),
                                    (3, 1.5, 2.5, None, None, None)], GEOCODE_SCHEMA)
    cache = spark.createDataFrame([(10, "2", "oak", "st", "lakemont", "lk", "57100", 5.0, 6.0, 0.8,
                                    dt.datetime(2024, 1, 1))],
                                  "cache_id long, house_number string, street_name string, street_type string, "
                                  "city string, state string, zip_code string, latitude double, longitude double, "
                                  "confidence double, cached_at timestamp")
    kept, new = geo.geocode_recovery(addresses, target, cache)
    assert kept.count() == 2
    got = {r.address_key: (r.geocode_method, r.latitude) for r in new.collect()}
    assert got == {2: ("cache", 5.0), 4: ("unresolved", None)}


def test_backfill_geometry(spark):
    target = spark.createDataFrame([(1, 1.0, 2.0, "cache", 0.9, None), (2, None, 2.0, "cache", 0.9, None),
                                    (3, 1.0, 2.0, "cache", 0.9, (9.0, 9.0, 4326))], GEOCODE_SCHEMA)
    got = {r.address_key: r.geom for r in geo.backfill_geometry(target).collect()}
    assert tuple(got[1]) == (2.0, 1.0, 4326) and got[2] is None and tuple(got[3]) == (9.0, 9.0, 4326)
