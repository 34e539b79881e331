"""Loading fixed-width and CSV lines, and the table store's publish rules."""

import csv
import datetime as dt
import io

from pyspark.sql import functions as F

from landledger.operators import sales as sales_ops
from landledger.operators.panel import snapshot_panel
from landledger.plans.inputs import Inputs
from landledger.sources.store import TableStore

D = dt.date


def _line(fields: dict, layout) -> str:
    out = ""
    for f in layout:
        out += str(fields.get(f.name, "")).ljust(f.width)[: f.width]
    return out


def test_fixed_width_edge_cases(spark, sf001):
    i = Inputs(spark, sf001)
    from landledger.sources.manifest import layout_fields
    layout = layout_fields(i.layouts, "vacancy_layout_v1")
    manifest = spark.createDataFrame([("vacancy", D(2022, 1, 1), D(2022, 3, 31), "vacancy_layout_v1", "f.dat")],
                                     "dataset string, start_date date, end_date date, field_reference string, path string")
    # made up for the test: one full line with a Latin-1 style name, a short line, a blank line and a CR line
    full = _line({"zip_code": "57100", "zip4": "0042", "street_name": "CÔTE", "city_name": "LAKEMONT",
                  "address_key": "9999999999", "walk_sequence": "", "update_date": "02/30/2020",
                  "file_release_date": "12/31/2020"}, layout)
    short = full[:100]
    lines = spark.createDataFrame([("f.dat", 1, full), ("f.dat", 2, short), ("f.dat", 3, "   "),
                                   ("f.dat", 4, full + "\r"), ("other.dat", 1, full)],
                                  "file_path string, line_no long, line string")
    panel = snapshot_panel(manifest, i.layouts, lines).orderBy("address_key").collect()
    assert len(panel) == 3
    full_rows = [r for r in panel if r.address_key == 9999999999]
    assert len(full_rows) == 2
    r = full_rows[0]
    assert r.zip4 == "0042" and r.street_name == "CÔTE" and r.city_name == "LAKEMONT"
    assert r.walk_sequence is None and r.update_date is None and r.file_release_date == D(2020, 12, 31)
    assert r.start_date == D(2022, 1, 1) and r.end_date == D(2022, 3, 31)
    short_row = [x for x in panel if x.address_key is None][0]
    assert short_row.zip_code == "57100" and short_row.city_name is None and short_row.filler is None
    assert full_rows[0] == full_rows[1]


def test_sales_load_matches_python_csv(spark, sf01):
    i = Inputs(spark, sf01)
    got = sales_ops.load_sales(i.manifests, i.layouts, i.sales_lines)
    lines = [r.line for r in i.sales_lines.orderBy("line_no").collect()]
    rows = list(csv.reader(io.StringIO("\n".join(lines))))
    header, data = rows[0], rows[1:]
    by = {h: k for k, h in enumerate(header)}
    want = sorted((int(d[by["Sales ID"]]), d[by["Parcel ID"]] or None, d[by["Grantee"]] or None) for d in data)
    have = sorted((r.sale_id, r.parcel_id, r.grantee) for r in got.select("sale_id", "parcel_id", "grantee").collect())
    assert have == want


def test_sales_second_load_appends_nothing(spark, sf001, scratch_dir):
    from landledger.plans import jobs
    store = TableStore(spark, scratch_dir)
    i = Inputs(spark, sf001)
    first = jobs.load_sales(spark, i, store).rows_reported
    second = jobs.load_sales(spark, i, store).rows_reported
    assert first > 0 and second == 0
    assert store.read(jobs.SALES).count() == first


def test_store_replace_append_and_versions(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert store.read("t") is None
    assert store.replace("t", spark.range(5)) == 5
    assert store.append("t", spark.range(3)) == 3
    assert store.read("t").count() == 8
    assert store.read_added("t").count() == 3
    assert store.replace("t", store.read("t").filter(F.col("id") > 2)) == 2
    assert store.read("t").count() == 2
    assert store.read("t", version=2).count() == 8


def test_quarantine_reasons(spark, sf01):
    i = Inputs(spark, sf01)
    bad = sales_ops.quarantine(i.manifests, i.layouts, i.sales_lines)
    loaded = sales_ops.load_sales(i.manifests, i.layouts, i.sales_lines)
    outside = sales_ops.outside_period(loaded).count()
    assert bad.filter(F.col("reason") == "out_of_period").count() == outside
    assert set(r.reason for r in bad.collect()) <= set(sales_ops.QUARANTINE_RULES)


def test_empty_csv_fields_keep_their_place(spark):
    from landledger.sources.delimited import split_csv

    lines = spark.createDataFrame([(",a,b",), ("a,,b",), ("a,b,",), (",",), ('"x,""y""",,z',)], "line string")
    assert [r[0] for r in lines.select(split_csv(lines["line"])).collect()] == [["", "a", "b"], ["a", "", "b"], ["a", "b", ""], ["", ""], ['x,"y"', "", "z"]]


def test_append_keeps_columns_of_both_sides(spark, scratch_dir):
    from landledger.sources.store import TableStore

    store = TableStore(spark, scratch_dir + "/tables")
    store.replace("t", spark.createDataFrame([(1, "a")], "x int, y string"))
    store.append("t", spark.createDataFrame([(2, 0.5)], "x int, z double"))
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a", None), (2, None, 0.5)]


def test_second_writer_of_a_version_fails(spark, scratch_dir):
    import pytest

    from landledger.sources.store import TableStore

    store = TableStore(spark, scratch_dir + "/tables")
    df = spark.createDataFrame([(1,)], "x int")
    store.replace("t", df)
    with pytest.raises(Exception, match="exist"):
        store._commit("t", [], df.schema, None)
    assert store.read("t").count() == 1
