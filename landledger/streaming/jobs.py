"""Streaming versions of the panel-driven jobs: spells, vacancy counts, geocodes and the sales load.

Lines arrive as a stream, files in any order and periods possibly late. The
manifest and layouts are static. Each micro-batch is parsed with the same
operators as the batch jobs and merged into state tables that hold partial
aggregates, so the final tables equal the batch results over the whole input:

* spells: state is per (key, date, state) partial aggregates; a batch
  appends its own and recomputes the spells of the keys it touched from
  their state rows alone;
* vacancy counts: state is per (period, key) "any vacant"; the periods a
  batch touched get new counts;
* geocodes: state is per-key partial collapses; keys a batch touched are
  collapsed again, geocoded and upserted, keys already in the given target
  are never touched;

State tables are append-only, so a batch writes only its own partial
aggregates; reading a touched key's state is a semi-join filter over them.
* sales: data lines wait in a holding table until their file's header has
  arrived, then are typed and appended once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landledger.operators import geocode as geo
from landledger.operators import sales as sales_ops
from landledger.operators.history import (ADDRESS_COLUMNS, CARRIED_COLUMNS, KEY, TRACKED_COLUMNS, collapse_entities,
                                          merge_state_groups, spells_from_groups, state_groups)
from landledger.operators.panel import snapshot_panel
from landledger.operators.vacancy import is_vacant
from landledger.sources.delimited import split_csv
from landledger.sources.manifest import layout_fields, layout_names, manifest_periods
from landledger.sources.store import TableStore
from landledger.streaming.batches import BATCH, applied, run_to_completion

LINES_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
                             T.StructField("line", T.StringType())])


def _touched(batch: DataFrame, key: str = KEY) -> DataFrame:
    return batch.select(F.col(key).alias("_tk")).distinct()


def _only(df: DataFrame, touched: DataFrame, key: str = KEY) -> DataFrame:
    return df.join(touched, F.col(key).eqNullSafe(F.col("_tk")), "left_semi")


def _except(df: DataFrame, touched: DataFrame, key: str = KEY) -> DataFrame:
    return df.join(touched, F.col(key).eqNullSafe(F.col("_tk")), "left_anti")


def stream_spells(spark: SparkSession, lines: DataFrame, manifests: DataFrame, layouts: DataFrame,
                  store: TableStore, checkpoint: str) -> DataFrame:
    """Maintain the spell table from streamed snapshot lines; returns the final table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        panel = snapshot_panel(manifests, layouts, batch)
        if not applied(store, "spell_groups", batch_id):
            store.append("spell_groups", state_groups(panel), {BATCH: batch_id})
        if not applied(store, "spells", batch_id):
            version = store.version("spell_groups")
            mine = store.read_added("spell_groups", version)  # the rows of this batch, so that its lines are parsed once
            touched = _touched(mine)
            if version > 1:  # only earlier batches' rows can belong to untouched keys
                mine = mine.unionByName(_only(store.read("spell_groups", version - 1), touched))
            mine = merge_state_groups(mine)
            fresh = spells_from_groups(mine)
            old = store.read("spells")
            kept = _except(old, touched) if old is not None else None
            store.replace("spells", fresh if kept is None else kept.unionByName(fresh), {BATCH: batch_id})

    run_to_completion(lines, handle, checkpoint, "spells_from_lines")
    return store.read("spells")


def stream_vacancy_counts(spark: SparkSession, lines: DataFrame, manifests: DataFrame, layouts: DataFrame,
                          store: TableStore, checkpoint: str) -> DataFrame:
    """Keep per-period distinct-key vacancy counts current; returns the final counts."""
    periods = manifest_periods(manifests, "vacancy")

    def handle(batch: DataFrame, batch_id: int) -> None:
        panel = snapshot_panel(manifests, layouts, batch).filter(F.col("address_key").isNotNull())
        kp = panel.groupBy("start_date", "address_key").agg(F.max(is_vacant()).alias("vacant"))
        if not applied(store, "key_periods", batch_id):
            store.append("key_periods", kp, {BATCH: batch_id})
        if not applied(store, "vacancy_counts", batch_id):
            touched = kp.select("start_date").distinct()
            state = (store.read("key_periods").join(touched, "start_date", "left_semi")
                     .groupBy("start_date", "address_key").agg(F.max("vacant").alias("vacant")))
            fresh = (state.groupBy("start_date").agg(F.count(F.lit(1)).alias("addresses"),
                                                     F.count_if("vacant").cast("bigint").alias("vacant"))
                     .join(periods, "start_date")
                     .select("start_date", "end_date", "addresses", "vacant",
                             (F.col("vacant") / F.col("addresses")).alias("vacancy_rate")))
            old = store.read("vacancy_counts")
            kept = old.join(touched, "start_date", "left_anti") if old is not None else None
            store.replace("vacancy_counts", fresh if kept is None else kept.unionByName(fresh), {BATCH: batch_id})

    run_to_completion(lines, handle, checkpoint, "vacancy_counts")
    return store.read("vacancy_counts")


def stream_geocodes(spark: SparkSession, lines: DataFrame, manifests: DataFrame, layouts: DataFrame,
                    given: DataFrame, cache: DataFrame, points: DataFrame, store: TableStore,
                    checkpoint: str) -> DataFrame:
    """Geocode addresses as they appear, revising a key's row when its collapsed address changes."""
    done_keys = given.select(F.col("address_key").alias("_gk")).distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        panel = snapshot_panel(manifests, layouts, batch)
        partial = collapse_entities(panel)
        touched = _touched(partial)
        if not applied(store, "collapsed", batch_id):
            store.append("collapsed", partial, {BATCH: batch_id})
        if not applied(store, "stream_geocodes", batch_id):
            current = collapse_entities(_only(store.read("collapsed"), touched))
            candidates = geo.geocodable(current).join(done_keys, F.col("address_key") == F.col("_gk"), "left_anti")
            fresh = geo.resolve(candidates, cache, points)
            old = store.read("stream_geocodes")
            kept = _except(old, touched, "address_key") if old is not None else None
            store.replace("stream_geocodes", fresh if kept is None else kept.unionByName(fresh), {BATCH: batch_id})

    run_to_completion(lines, handle, checkpoint, "geocode_new_addresses")
    return store.read("stream_geocodes")


def stream_sales(spark: SparkSession, lines: DataFrame, manifests: DataFrame, layouts: DataFrame,
                 store: TableStore, checkpoint: str) -> DataFrame:
    """Load sales lines as they stream in, each data line appended exactly once.

    A file's header is recognised by content: its fields include every
    source name its layout maps. Only the earliest such line is the header;
    later ones are data, as in a batch load. Data lines whose file has no header yet wait
    in a holding table and are released, parsed with that header, in the
    batch where it arrives. Returns the loaded rows (the 29 sales columns).
    """
    files = F.broadcast(sales_ops.sales_files(manifests).select("path", "start_date", "end_date", "field_reference"))
    fields_by_layout = {layout: layout_fields(layouts, layout) for layout in layout_names(sales_ops.sales_files(manifests))}
    header_test = F.lit(False)
    for layout, fields in fields_by_layout.items():
        names = F.array(*[F.lit(f.source_name) for f in fields if f.source_name])
        cells = split_csv(F.col("line"))
        header_test = header_test | ((F.col("field_reference") == layout)
                                     & F.forall(names, lambda n: F.array_contains(cells, n)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        columns = LINES_SCHEMA.fieldNames()
        held, old = store.read("sales_hold"), store.read("sales_headers")
        pool = batch.select(*columns)
        if held is not None:
            pool = held.unionByName(pool)
        known = pool.join(files, pool["file_path"] == files["path"]).filter(header_test).select("file_path", F.col("line").alias("header_line"), F.col("line_no").alias("header_no"))
        if old is not None:  # a header that gives way to an earlier line is data after all
            known = old.unionByName(known)
            pool = pool.unionByName(old.select("file_path", F.col("header_no").alias("line_no"), F.col("header_line").alias("line")).select(*columns))
        headers = known.groupBy("file_path").agg(F.min_by("header_line", "header_no").alias("header_line"), F.min("header_no").alias("header_no"))
        data = pool.join(files, pool["file_path"] == files["path"]).drop("path").join(headers, "file_path", "left")
        if not applied(store, "stream_sales", batch_id):
            ready = (data.filter(F.col("line_no") != F.col("header_no"))
                     .withColumn("header", split_csv(F.col("header_line"))).withColumn("fields", split_csv(F.col("line"))))
            parts = [sales_ops.typed_sales(fields, ready.filter(F.col("field_reference") == layout))
                     for layout, fields in fields_by_layout.items()]
            store.append("stream_sales", reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts), {BATCH: batch_id})
        if not applied(store, "sales_hold", batch_id):
            store.replace("sales_hold", data.filter("header_no IS NULL").select(*columns), {BATCH: batch_id})
        if not applied(store, "sales_headers", batch_id):  # last, as the steps above read the headers known before
            store.replace("sales_headers", headers, {BATCH: batch_id})

    run_to_completion(lines, handle, checkpoint, "sales_load")
    return store.read("stream_sales")
