"""Streaming jobs fed files out of period order, several micro-batches, and a restart."""

import os

from pyspark.sql import functions as F

from landledger.operators.history import state_groups
from landledger.operators.sales import load_sales
from landledger.plans import queries
from landledger.plans.inputs import Inputs
from landledger.sources.store import TableStore
from landledger.streaming import jobs as sj


def _arrive_out_of_order(spark, lines, folder):
    """Write one Parquet file per source file, newest periods first, so they stream in reverse order."""
    paths = sorted(r[0] for r in lines.select("file_path").distinct().collect())
    for n, p in enumerate(reversed(paths)):
        lines.filter(F.col("file_path") == p).coalesce(1).write.parquet(os.path.join(folder, f"part{n:03d}"))
    return sorted(os.path.join(folder, d) for d in os.listdir(folder))


def _stream(spark, folder, files_per_batch=4):
    return (spark.readStream.schema(sj.LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_stream_spells_out_of_order_equal_batch(spark, sf001, scratch_dir):
    i = Inputs(spark, sf001)
    src = os.path.join(scratch_dir, "arrivals")
    _arrive_out_of_order(spark, i.snapshot_lines, src)
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    cp = os.path.join(scratch_dir, "cp")
    got = sj.stream_spells(spark, _stream(spark, src), i.manifests, i.layouts, store, cp)
    want = queries.address_spells(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    batches = store.meta("spells")["batch_id"]
    assert batches >= 2
    again = sj.stream_spells(spark, _stream(spark, src), i.manifests, i.layouts, store, cp)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


def test_stream_vacancy_counts_equal_batch(spark, sf001, scratch_dir):
    i = Inputs(spark, sf001)
    src = os.path.join(scratch_dir, "arrivals")
    _arrive_out_of_order(spark, i.snapshot_lines, src)
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    got = sj.stream_vacancy_counts(spark, _stream(spark, src), i.manifests, i.layouts, store,
                                   os.path.join(scratch_dir, "cp"))
    want = queries.vacancy_rate_by_quarter(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_sales_header_after_data(spark, sf001, scratch_dir):
    i = Inputs(spark, sf001)
    src = os.path.join(scratch_dir, "arrivals")
    lines = i.sales_lines
    lines.filter(F.col("line_no") > 1).coalesce(1).write.parquet(os.path.join(src, "a_data"))
    lines.filter(F.col("line_no") == 1).coalesce(1).write.parquet(os.path.join(src, "b_header"))
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    got = sj.stream_sales(spark, _stream(spark, src, 1), i.manifests, i.layouts, store,
                          os.path.join(scratch_dir, "cp"))
    assert store.meta("stream_sales")["batch_id"] == 1
    want = queries.load_sales(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_repeated_header_lines_are_data(spark, data_dir, scratch_dir):
    inputs = Inputs(spark, f"{data_dir}/sf0.001")
    lines = inputs.sales_lines
    header = lines.groupBy("file_path").agg(F.min_by("line", "line_no").alias("line"), F.max("line_no").alias("last"))
    again = header.select("file_path", (F.col("last") + 1).alias("line_no"), "line")
    # the repeated header arrives in a file of its own, before or after the others
    again.coalesce(1).write.parquet(f"{scratch_dir}/lines")
    lines.select("file_path", "line_no", "line").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/lines")
    stream = spark.readStream.schema(sj.LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/lines")
    got = sj.stream_sales(spark, stream, inputs.manifests, inputs.layouts, TableStore(spark, f"{scratch_dir}/tables"), f"{scratch_dir}/checkpoint")
    want = load_sales(inputs.manifests, inputs.layouts, spark.read.parquet(f"{scratch_dir}/lines"))
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_streamed_lines_are_dealt_out_before_they_are_sorted(spark, sf001):
    plan = state_groups(Inputs(spark, sf001).panel())._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan.split("Exchange hashpartitioning")[1]
