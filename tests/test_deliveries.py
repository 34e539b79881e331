"""Delivered files: records that span lines, bad records, and quarters that arrive late."""

import csv
import io
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from landledger.operators.history import collapse_entities, collapse_spells
from landledger.operators.summaries import distinct_addresses, summarize_quarters
from landledger.plans import jobs
from landledger.plans.inputs import Inputs
from landledger.sources.store import TableStore


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def first_broken_rule(record, header, start, end):
    """The rules of the quarantine, one record at a time."""
    if len(record) != len(header):
        return "field_count"
    value = dict(zip(header, record, strict=True))

    def number(text, kind=float):
        try:
            return kind(text)
        except ValueError:
            return None

    if number(value["Sales ID"], int) is None:
        return "sale_id"
    sold = value["Sale Date"] and number(value["Sale Date"], date.fromisoformat)
    if sold is None:
        return "sale_date"
    if value["Sale Price"] and number(value["Sale Price"]) is None:
        return "amt_sale_price"
    if any(v and number(v) is None for k, v in value.items() if k.lower() in ("longitude", "latitude", "x", "y")):
        return "coordinates"
    return "out_of_period" if sold and not start <= sold <= end else None


def test_delivered_sales_load_once_without_bad_records(spark, sf01, scratch_dir):
    inputs, store = Inputs(spark, sf01), TableStore(spark, scratch_dir)
    jobs.load_sales(spark, inputs, store)
    result = jobs.load_delivered_sales(spark, inputs, store)
    good, bad = [], {}
    for file in inputs.delivered_files.filter("dataset = 'assessors_sales'").collect():
        header, *records = [r for r in csv.reader(io.StringIO(file["content"], newline="")) if r]
        for record in records:
            rule = first_broken_rule(record, header, file["start_date"], file["end_date"])
            if rule:
                bad[rule] = bad.get(rule, 0) + 1
            else:
                value = dict(zip(header, record, strict=True))
                good.append((int(value["Sales ID"]), value["Grantor"] or None, value["Grantee"] or None, value["Sale Date"] or None))
    added = [(r["sale_id"], r["grantor"], r["grantee"], r["sale_date"] and str(r["sale_date"])) for r in store.read_added(jobs.SALES).collect()]
    assert sorted(map(str, added)) == sorted(map(str, good)) and result.rows_reported == len(good)
    assert any("\n\n" in str(part) or "\n" in str(part) for row in good for part in row) or len(good) < 5
    assert result.details["quarantined"] == bad and store.read(jobs.QUARANTINE).count() == sum(bad.values())
    version = store.version(jobs.SALES)
    assert jobs.load_delivered_sales(spark, inputs, store).rows_reported == 0 and store.version(jobs.SALES) == version


def test_late_quarter_equals_a_rebuild_also_after_a_stop(spark, sf01, scratch_dir):
    inputs, store = Inputs(spark, sf01), TableStore(spark, scratch_dir)
    jobs.load_snapshots(spark, inputs, store)
    jobs.address_spells(spark, inputs, store)
    old, old_version = store.read(jobs.SPELLS), store.version(jobs.SPELLS)
    assert jobs.load_late_quarters(spark, inputs, store).rows_reported > 0
    want = collapse_spells(store.read(jobs.SNAPSHOTS))
    assert same(store.read(jobs.SPELLS), want) and not same(old, want)
    version = store.version(jobs.SPELLS)
    assert jobs.load_late_quarters(spark, inputs, store).rows_reported == 0 and store.version(jobs.SPELLS) == version
    # the state after a stop between the two tables: the panel is new, the spells are old
    store.replace(jobs.SPELLS, old, {jobs.PANEL_VERSION: 1})
    assert old_version < version and jobs.load_late_quarters(spark, inputs, store).rows_reported == 0
    assert same(store.read(jobs.SPELLS), want)


def test_a_delivery_updates_all_tables_as_a_rebuild_would(spark, sf01, scratch_dir):
    inputs, store = Inputs(spark, sf01), TableStore(spark, scratch_dir)
    jobs.run(spark, sf01, store, inputs=inputs)
    names = [jobs.SALES, jobs.SNAPSHOTS, jobs.SPELLS, jobs.ADDRESSES, jobs.GEOCODES, jobs.LINKS]
    start = {name: store.version(name) for name in names}
    old_addresses, old_links = store.read(jobs.ADDRESSES), store.read(jobs.LINKS)
    jobs.process_delivery(spark, inputs, store)
    addresses, links = collapse_entities(store.read(jobs.SNAPSHOTS)), store.read(jobs.LINKS)
    assert same(store.read(jobs.ADDRESSES), addresses) and not same(old_addresses, addresses)
    assert same(store.read(jobs.SPELLS), collapse_spells(store.read(jobs.SNAPSHOTS)))
    for name in names:
        before, after = [Counter(map(str, store.read(name, v).collect())) for v in (start[name], store.version(name))]
        assert store.changed_rows(name, start[name], store.version(name)) == ((before - after).total(), (after - before).total())
        assert store.rows(name) == after.total()
    now = {name: store.version(name) for name in names}
    jobs.process_delivery(spark, inputs, store)
    assert now == {name: store.version(name) for name in names}
    # the state after a stop behind the spells: addresses and links are old
    store.replace(jobs.ADDRESSES, old_addresses, {jobs.PANEL_VERSION: 1})
    store.replace(jobs.LINKS, old_links, {jobs.ADDRESSES_VERSION: 1})
    jobs.process_delivery(spark, inputs, store)
    assert same(store.read(jobs.ADDRESSES), addresses) and same(store.read(jobs.LINKS), links)
    assert jobs.estimate_remaining(store) == max(addresses.count() - store.read(jobs.GEOCODES).count(), 0)


def test_only_new_quarters_are_summarized(spark, sf01, scratch_dir):
    inputs, store = Inputs(spark, sf01), TableStore(spark, scratch_dir)
    everything = summarize_quarters(inputs.panel())
    latest = inputs.manifests.filter("dataset = 'vacancy'").agg({"start_date": "max"}).first()[0]
    full, inputs.manifests = inputs.manifests, inputs.manifests.filter(F.col("start_date") != latest)
    jobs.summarize_new_quarters(spark, inputs, store)
    assert store.read(jobs.SUMMARIES).filter(F.col("start_date") == latest).isEmpty()
    inputs = Inputs(spark, sf01)
    inputs.manifests = full
    inputs.snapshot_lines = inputs.snapshot_lines.join(full.filter(F.col("start_date") == latest).select(F.col("path").alias("file_path")), "file_path", "left_semi")
    jobs.summarize_new_quarters(spark, inputs, store)  # earlier lines are gone by now
    assert store.rows(jobs.SUMMARIES) == everything.count()
    assert distinct_addresses(store.read(jobs.SUMMARIES)).first() == distinct_addresses(everything).first()
    assert jobs.summarize_new_quarters(spark, inputs, store).rows_reported == 0
