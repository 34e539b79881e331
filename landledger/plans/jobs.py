"""The eight jobs that maintain the published tables, and a runner for all of them.

Each job reads the raw inputs it needs from an input folder and the tables
its predecessors published from a ``TableStore``, writes its result with an
all-or-nothing replace or an append, and reports a row count:

=====  ===================  =====  ==========================================
order  job                  phase  reported count
=====  ===================  =====  ==========================================
1      load_sales           1      rows appended (files already loaded skip)
2      load_snapshots       1      rows written (replace)
3      address_spells       1      rows written (replace)
4      unique_addresses     1      rows written (replace)
5      geocode_pending      2      rows appended (keys already geocoded skip)
6      geocode_recovery     2      rows appended (unresolved rows dropped)
7      parcel_link          2      matched rows (replace)
8      geometry_backfill    3      rows filled (rewrite in place)
=====  ===================  =====  ==========================================
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landledger.operators import geocode as geo
from landledger.operators import incremental as inc
from landledger.operators import linkage
from landledger.operators import sales as sales_ops
from landledger.operators.contracts import require_clean
from landledger.operators.history import collapse_entities, collapse_spells, merge_spells
from landledger.operators.panel import VACANCY, checked_panel, snapshot_panel, snapshot_validation
from landledger.operators.summaries import summarize_quarters
from landledger.plans.inputs import Inputs, main_city_addresses
from landledger.sources.deliveries import join_quoted_lines, place_files
from landledger.sources.scratch import Scratch, stored
from landledger.sources.store import TableStore

SALES, SNAPSHOTS, SPELLS, ADDRESSES, GEOCODES, LINKS = "sales", "snapshots", "spells", "addresses", "geocodes", "links"
QUARANTINE, SUMMARIES = "sales_quarantine", "quarter_summaries"
#: With each spell and address table goes the version of the panel that it was made from, and with each link that of the addresses.
PANEL_VERSION, ADDRESSES_VERSION = "panel_version", "addresses_version"
MAIN_CITY = "LAKEMONT"


@dataclass
class JobResult:
    task_name: str
    rows_reported: int | None
    success: bool
    details: dict = field(default_factory=dict)
    error: str | None = None


def load_sales(spark: SparkSession, inputs: Inputs, store: TableStore, lines: DataFrame | None = None) -> JobResult:
    """Append every manifest-listed sales file whose exact period the sales table does not hold.

    ``lines`` takes the place of the input folder's sales lines.
    """
    current = store.read(SALES)
    loaded = current.select("start_date", "end_date") if current is not None else None
    new = sales_ops.load_sales(inputs.manifests, inputs.layouts, inputs.sales_lines if lines is None else lines, loaded)
    if new is None:
        return JobResult("load_sales", 0, True)
    return JobResult("load_sales", store.append(SALES, new), True)


def load_valid_sales(spark: SparkSession, inputs: Inputs, store: TableStore) -> JobResult:
    """As ``load_sales``, but lines that break a rule go to the quarantine table; reports their number per reason.

    Header lines break no rule, so the remaining lines of a file keep their header.
    """
    store.replace(QUARANTINE, sales_ops.quarantine(inputs.manifests, inputs.layouts, inputs.sales_lines))
    bad = store.read(QUARANTINE)
    valid = inputs.sales_lines.join(bad.select("file_path", "line_no"), ["file_path", "line_no"], "left_anti")
    result = load_sales(spark, inputs, store, valid)
    result.details["quarantined"] = {r["reason"]: r["count"] for r in bad.groupBy("reason").count().collect()}
    return result


def load_snapshots(spark: SparkSession, inputs: Inputs, store: TableStore, strict: bool = False) -> JobResult:
    """Rebuild the typed panel; report rows and, per column, values that failed to convert."""
    if strict:
        require_clean(snapshot_validation(inputs.manifests, inputs.layouts, inputs.snapshot_lines))
    panel, failures = checked_panel(inputs.manifests, inputs.layouts, inputs.snapshot_lines)
    rows = store.replace(SNAPSHOTS, panel)
    return JobResult("load_snapshots", rows, True, {"failed_conversions": {c: n for c, n in failures.get.items() if n > 0}})


def address_spells(spark: SparkSession, inputs: Inputs, store: TableStore) -> JobResult:
    """Rebuild the spell table from the published panel."""
    version = store.version(SNAPSHOTS)
    return JobResult("address_spells", store.replace(SPELLS, collapse_spells(store.read(SNAPSHOTS, version)), {PANEL_VERSION: version}), True)


def unique_addresses(spark: SparkSession, inputs: Inputs, store: TableStore) -> JobResult:
    """Rebuild the one-row-per-address table from the published panel.

    Spells made from the same panel hold the smallest values of all its rows already, so they take its place where they exist.
    """
    version = store.version(SNAPSHOTS)
    spells_fit = store.meta(SPELLS).get(PANEL_VERSION) == version
    rows = store.read(SPELLS) if spells_fit else store.read(SNAPSHOTS, version)
    return JobResult("unique_addresses", store.replace(ADDRESSES, collapse_entities(rows), {PANEL_VERSION: version}), True)


def geocode_pending(spark: SparkSession, inputs: Inputs, store: TableStore, batch_size: int | None = None,
                    max_batches: int | None = None) -> JobResult:
    """Append geocodes for every pending address; optionally in capped batches, each a restart point.

    With ``batch_size`` each batch is the lowest pending keys and is committed
    on its own, so a stopped run resumes where the last commit left off;
    ``max_batches`` stops after that many commits (a capped run).
    """
    addresses = store.read(ADDRESSES)
    if batch_size is None:
        rows = store.append(GEOCODES, geo.geocode_pending(addresses, store.read(GEOCODES),
                                                          inputs.geocode_cache, inputs.address_points))
        return JobResult("geocode_pending", rows, True)
    total, batches = 0, 0
    while max_batches is None or batches < max_batches:
        batch = inc.pending_batch(geo.geocodable(addresses), store.read(GEOCODES), ["address_key"], batch_size)
        rows = store.append(GEOCODES, geo.resolve(batch, inputs.geocode_cache, inputs.address_points))
        batches += 1
        total += rows
        if rows < batch_size:
            break
    return JobResult("geocode_pending", total, True, {"batches": batches})


def geocode_recovery(spark: SparkSession, inputs: Inputs, store: TableStore) -> JobResult:
    """Drop unresolved rows and resolve every pending address from the cache; publish once.

    Kept and new rows are written together as one new version, so no reader
    ever sees the table with rows deleted but not yet re-added. The deleted
    and appended counts are observed during that single write.
    """
    target = store.read(GEOCODES)
    kept, new = geo.geocode_recovery(store.read(ADDRESSES), target, inputs.geocode_cache)
    kept_obs, new_obs = Observation("kept_rows"), Observation("new_rows")
    kept = kept.observe(kept_obs, F.count(F.lit(1)).alias("n"))
    new = new.observe(new_obs, F.count(F.lit(1)).alias("n"))
    before = target.count()
    store.replace(GEOCODES, kept.unionByName(new))
    appended = int(new_obs.get["n"])
    return JobResult("geocode_recovery", appended, True, {"deleted": before - int(kept_obs.get["n"])})


def parcel_link(spark: SparkSession, inputs: Inputs, store: TableStore, city: str = MAIN_CITY) -> JobResult:
    """Rebuild the address-to-parcel link; report matched rows and the three summary counts."""
    version = store.version(ADDRESSES)
    addresses = linkage.normalize_addresses(main_city_addresses(store.read(ADDRESSES, version), city))
    links = linkage.link(addresses, linkage.normalize_parcels(inputs.parcels))
    store.replace(LINKS, links, {ADDRESSES_VERSION: version})
    summary = linkage.link_summary(store.read(LINKS)).collect()[0].asDict()
    return JobResult("parcel_link", summary["matched"], True, summary)


def geometry_backfill(spark: SparkSession, inputs: Inputs, store: TableStore) -> JobResult:
    """Fill missing points from coordinates and publish the rewritten table once."""
    target = store.read(GEOCODES)
    fillable = F.col("geom").isNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    filled = target.filter(fillable).count()
    store.replace(GEOCODES, geo.backfill_geometry(target))
    return JobResult("geometry_backfill", filled, True)


def load_new_quarters(spark: SparkSession, inputs: Inputs, store: TableStore) -> JobResult:
    """Append only the vacancy files whose exact period the published panel does not hold yet."""
    current = store.read(SNAPSHOTS)
    held = current.select("start_date", "end_date") if current is not None else None
    new = snapshot_panel(inputs.manifests, inputs.layouts, inputs.snapshot_lines, skip_periods=held)
    return JobResult("load_new_quarters", store.append(SNAPSHOTS, new), True)


def merge_new_quarter(spark: SparkSession, store: TableStore, new_rows: DataFrame) -> JobResult:
    """Upsert the spell table with panel rows of a newly arrived later period."""
    merged = merge_spells(store.read(SPELLS), store.read(SNAPSHOTS), stored(new_rows, "new-rows"))
    rows = store.replace(SPELLS, merged)
    return JobResult("merge_new_quarter", rows, True)


def _new_files(inputs: Inputs, dataset: str, table: DataFrame | None) -> DataFrame:
    """Delivered files of a dataset whose exact period the table does not hold."""
    files = inputs.delivered_files.filter(F.col("dataset") == dataset)
    return files if table is None else files.join(table.select("start_date", "end_date").distinct(), ["start_date", "end_date"], "left_anti")


def load_delivered_sales(spark: SparkSession, inputs: Inputs, store: TableStore) -> JobResult:
    """Append the good records of newly delivered sales files; reports their number, and the bad ones by broken rule.

    Files are placed below the store's root and loaded from there. Bad records go to the quarantine table first. A run that
    stopped after that leaves the sales to the next run, which does not write the same file's bad records again.
    """
    files = _new_files(inputs, sales_ops.SALES, store.read(SALES))
    if files.isEmpty():
        return JobResult("load_delivered_sales", 0, True, {"quarantined": {}})
    scratch = Scratch(spark)
    records = scratch.store(join_quoted_lines(place_files(files, f"{store.root}/delivered-{uuid.uuid4().hex}")), "sales-records")
    files = files.drop("content")
    bad = scratch.store(sales_ops.quarantine(files, inputs.layouts, records), "bad-records")
    known = store.read(QUARANTINE)
    store.append(QUARANTINE, bad if known is None else bad.join(known.select("file_path").distinct(), "file_path", "left_anti").select(*bad.columns))
    counts = {r["reason"]: r["count"] for r in bad.groupBy("reason").count().collect()}
    rows = store.append(SALES, sales_ops.valid_sales(files, inputs.layouts, records))
    scratch.remove(records, bad)
    return JobResult("load_delivered_sales", rows, True, {"quarantined": counts})


def load_late_quarters(spark: SparkSession, inputs: Inputs, store: TableStore) -> JobResult:
    """Add delivered vacancy files of missing periods to the panel and bring the spells up to date; reports panel rows.

    The spell table knows the panel version it was made from. So a run that stopped between the two tables is completed by
    the next one, and a run without new files changes nothing.
    """
    files, rows = _new_files(inputs, VACANCY, store.read(SNAPSHOTS)), 0
    if not files.isEmpty():
        lines = place_files(files, f"{store.root}/delivered-{uuid.uuid4().hex}")
        rows = store.append(SNAPSHOTS, snapshot_panel(files.drop("content"), inputs.layouts, lines))
    update_spells(spark, inputs, store)
    return JobResult("load_late_quarters", rows, True)


def _gained_rows(store: TableStore, done: int, now: int) -> DataFrame:
    """The rows that the panel gained after version ``done``."""
    return reduce(DataFrame.unionByName, [store.read_added(SNAPSHOTS, version) for version in range(done + 1, now + 1)])


def update_spells(spark: SparkSession, inputs: Inputs, store: TableStore) -> JobResult:
    """Merge into the spells all rows that the panel gained since they were made; reports the rows of the new table."""
    done, now = store.meta(SPELLS).get(PANEL_VERSION), store.version(SNAPSHOTS)
    if done is None:
        return address_spells(spark, inputs, store)
    if done == now:
        return JobResult("update_spells", 0, True)
    gained = _gained_rows(store, done, now)
    merged = merge_spells(store.read(SPELLS), store.read(SNAPSHOTS, done), gained)
    return JobResult("update_spells", store.replace(SPELLS, merged, {PANEL_VERSION: now}), True)


def update_addresses(spark: SparkSession, inputs: Inputs, store: TableStore) -> JobResult:
    """Merge into the addresses all rows that the panel gained since they were made; older rows are not read again."""
    done, now = store.meta(ADDRESSES).get(PANEL_VERSION), store.version(SNAPSHOTS)
    if done is None:
        return unique_addresses(spark, inputs, store)
    if done == now:
        return JobResult("update_addresses", 0, True)
    current = store.read(ADDRESSES)
    merged = collapse_entities(current.unionByName(_gained_rows(store, done, now).select(*current.columns)))
    return JobResult("update_addresses", store.replace(ADDRESSES, merged, {PANEL_VERSION: now}), True)


def process_delivery(spark: SparkSession, inputs: Inputs, store: TableStore) -> list[JobResult]:
    """Load all delivered files and bring spells, addresses, geocodes and links up to date.

    Each table tells what it was made from. So a run that stopped between two tables is completed by the next one, and a
    run without new files changes nothing.
    """
    results = [load_delivered_sales(spark, inputs, store), load_late_quarters(spark, inputs, store), update_addresses(spark, inputs, store)]
    if not geo.pending(geo.geocodable(store.read(ADDRESSES)), store.read(GEOCODES)).isEmpty():
        results.append(geocode_pending(spark, inputs, store))
    if store.meta(LINKS).get(ADDRESSES_VERSION) != store.version(ADDRESSES):
        results.append(parcel_link(spark, inputs, store))
    return results


def estimate_remaining(store: TableStore) -> int:
    """About how many addresses still wait for geocoding, from the row counts kept with both tables; reads no data."""
    return max(store.rows(ADDRESSES) - store.rows(GEOCODES), 0)


def summarize_new_quarters(spark: SparkSession, inputs: Inputs, store: TableStore) -> JobResult:
    """Append the summaries of quarters that have none yet. Only the files of those quarters are parsed."""
    done = store.read(SUMMARIES)
    new = snapshot_panel(inputs.manifests, inputs.layouts, inputs.snapshot_lines, skip_periods=done)
    return JobResult("summarize_new_quarters", store.append(SUMMARIES, summarize_quarters(new)), True)


# The jobs in dependency order, with their phase.
JOBS = [
    ("load_sales", 1, load_sales),
    ("load_snapshots", 1, load_snapshots),
    ("address_spells", 1, address_spells),
    ("unique_addresses", 1, unique_addresses),
    ("geocode_pending", 2, geocode_pending),
    ("geocode_recovery", 2, geocode_recovery),
    ("parcel_link", 2, parcel_link),
    ("geometry_backfill", 3, geometry_backfill),
]

RUN_SCHEMA = T.StructType([T.StructField("run_order", T.IntegerType()), T.StructField("task_name", T.StringType()),
                           T.StructField("phase", T.IntegerType()), T.StructField("rows_reported", T.LongType()),
                           T.StructField("success", T.BooleanType())])


class RunFailed(RuntimeError):
    """At least one job of a run failed; ``results`` has the outcome of every job."""

    def __init__(self, results: list[tuple[int, str, int, JobResult]]) -> None:
        super().__init__("; ".join(f"{name}: {r.error}" for _, name, _, r in results if not r.success))
        self.results = results


def run(spark: SparkSession, folder: str, store: TableStore, task: str | None = None,
        phase: int | None = None, inputs: Inputs | None = None) -> list[tuple[int, str, int, JobResult]]:
    """Run one named job, one phase, or all jobs in order; a failing job does not stop later ones.

    Once all have run, ``RunFailed`` tells of those that failed and why. ``inputs`` takes the place of the folder's tables.
    """
    inputs = inputs or Inputs(spark, folder)
    if not store.exists(GEOCODES):
        store.replace(GEOCODES, inputs.geocodes)
    out = []
    for order, (name, ph, job) in enumerate(JOBS, start=1):
        if (task is not None and name != task) or (phase is not None and ph != phase):
            continue
        try:
            result = job(spark, inputs, store)
        except Exception as exc:  # a failed job is reported, and the run goes on
            result = JobResult(name, None, False, error=f"{type(exc).__name__}: {exc}")
        out.append((order, name, ph, result))
    if any(not result.success for *_, result in out):
        raise RunFailed(out)
    return out


def run_report(spark: SparkSession, results, with_errors: bool = False) -> DataFrame:
    """The run as a table: one row per job with its order, phase, count and success, and on request why it failed."""
    rows = [(o, n, p, r.rows_reported, r.success, r.error) for o, n, p, r in results]
    report = spark.createDataFrame(rows, T.StructType(RUN_SCHEMA.fields + [T.StructField("error_message", T.StringType())]))
    return report if with_errors else report.drop("error_message")
