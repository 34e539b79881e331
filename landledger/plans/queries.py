"""Named queries over a folder of input tables: each takes ``(spark, folder)`` and returns a DataFrame.

These are the result sets the jobs write, and the analytical questions asked
of them, expressed as lazy plans over the raw inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.operators import geocode as geo
from landledger.operators import linkage, parcel_history, price_index, sales, summaries
from landledger.operators import spatial
from landledger.operators import vacancy as vac
from landledger.operators.history import state_change_flags as _state_change_flags
from landledger.operators.panel import snapshot_validation
from landledger.plans import jobs
from landledger.plans.inputs import Inputs, main_city_addresses
from landledger.plans.workspace import scratch_dir
from landledger.sources.scratch import stored
from landledger.sources.store import TableStore

MAIN_CITY = "LAKEMONT"


# Panel and histories.

def load_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The typed quarterly panel from every manifest-listed vacancy file."""
    return Inputs(spark, folder).panel()


def snapshot_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column null and failed-conversion counts of the panel load."""
    i = Inputs(spark, folder)
    return snapshot_validation(i.manifests, i.layouts, i.snapshot_lines)


def unique_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per address key with its first and last covered dates."""
    return Inputs(spark, folder).unique_addresses()


def address_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 state history: one row per address key and run of unchanged state."""
    return Inputs(spark, folder).spells()


def state_change_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every panel row with its change flag and running island number."""
    return _state_change_flags(Inputs(spark, folder).panel(lineage=True))


# Normalisation and linkage.

def normalize_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """House number, direction, street name and type of every collapsed address."""
    return linkage.normalize_addresses(Inputs(spark, folder).unique_addresses())


def normalize_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """The same four components for every parcel row with address text."""
    return linkage.normalize_parcels(Inputs(spark, folder).parcels)


def link_inputs(i: Inputs, city: str = MAIN_CITY) -> tuple[DataFrame, DataFrame]:
    """Normalised main-city addresses and parcels, each materialised once (the link reads both twice)."""
    addresses = i.shared("link_addresses", lambda: linkage.normalize_addresses(
        main_city_addresses(i.unique_addresses(), city)))
    return addresses, i.shared("link_parcels", lambda: linkage.normalize_parcels(i.parcels))


def _link(i: Inputs) -> DataFrame:
    if "_link" not in i.__dict__:
        i.__dict__["_link"] = linkage.link(*link_inputs(i))
    return i.__dict__["_link"]


def parcel_link(spark: SparkSession, folder: str) -> DataFrame:
    """The main city's addresses reconciled with all parcels, leftovers of both sides kept."""
    return _link(Inputs(spark, folder))


def link_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Matched, unmatched-address and unmatched-parcel counts of the link."""
    return linkage.link_summary(_link(Inputs(spark, folder)))


def parcels_sharing_address(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised addresses claimed by several parcel ids, and the one the link keeps."""
    return linkage.parcels_sharing_address(linkage.normalize_parcels(Inputs(spark, folder).parcels))


def parcel_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Parcel ids on several roll rows, and whether the rows agree."""
    return linkage.parcel_duplicate_ids(Inputs(spark, folder).parcels)


# Geocoding.

def geocode_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a geocoding run appends: pending addresses resolved from cache, then address points."""
    i = Inputs(spark, folder)
    return geo.geocode_pending(i.unique_addresses(), i.geocodes, i.geocode_cache, i.address_points)


def geocode_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """The geocode table after recovery: kept rows plus cache-only answers for every pending address."""
    i = Inputs(spark, folder)
    kept, new = geo.geocode_recovery(i.unique_addresses(), i.geocodes, i.geocode_cache)
    return kept.unionByName(new)


def geocode_cache_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every geocodable address resolved from the cache alone."""
    i = Inputs(spark, folder)
    return geo.resolve(geo.geocodable(i.unique_addresses()), i.geocode_cache).drop("geom")


def geometry_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The geocode table with missing points filled from their coordinates."""
    return geo.backfill_geometry(Inputs(spark, folder).geocodes)


def unresolvable_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Geocodable addresses that neither lookup table can resolve."""
    i = Inputs(spark, folder)
    return geo.unresolvable(i.unique_addresses(), i.geocode_cache, i.address_points)


def geocode_interpolated(spark: SparkSession, folder: str) -> DataFrame:
    """Positions of otherwise unresolvable addresses, estimated from known house numbers of their street."""
    return geo.interpolate(unresolvable_addresses(spark, folder), Inputs(spark, folder).address_points)


def geocode_cache_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Cache keys whose entries disagree on position, with the entry geocoding uses."""
    return geo.cache_conflicts(Inputs(spark, folder).geocode_cache)


def geocode_method_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode rows per method with coordinate and geometry completeness."""
    return geo.method_summary(Inputs(spark, folder).geocodes)


def geocode_inconsistencies(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode rows whose method, coordinates and geometry contradict each other."""
    return geo.inconsistencies(Inputs(spark, folder).geocodes)


def geocode_coverage_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Share of geocodable addresses per zip code already located in the target."""
    i = Inputs(spark, folder)
    return geo.coverage_by_zip(i.unique_addresses(), i.geocodes)


def zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Mean position and point count of address points per zip code."""
    return geo.zip_centroids(Inputs(spark, folder).address_points)


# Sales.

def load_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales rows of every manifest-listed export (the target starts empty)."""
    return Inputs(spark, folder).sales()


def sales_validation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Sales data lines that break a rule, each with the first rule broken."""
    i = Inputs(spark, folder)
    return sales.quarantine(i.manifests, i.layouts, i.sales_lines)


def sales_by_year_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    """Sales volume and price summary per sale year and neighborhood."""
    return sales.by_year_neighborhood(Inputs(spark, folder).sales())


def sale_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of positive sale prices per year."""
    return sales.price_quantiles(Inputs(spark, folder).sales())


def repeat_sales_price_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each repeat sale of a parcel with its previous sale and the price change."""
    return sales.repeat_sales(Inputs(spark, folder).sales())


def duplicate_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows the export repeats exactly, with their number of copies."""
    return sales.duplicate_rows(Inputs(spark, folder).sales())


def sales_outside_period(spark: SparkSession, folder: str) -> DataFrame:
    """Sales dated outside the period their file covers."""
    return sales.outside_period(Inputs(spark, folder).sales())


def unlinked_sales_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """Sales parcel ids missing from the roll, with a candidate when only trailing periods differ."""
    i = Inputs(spark, folder)
    return sales.unlinked_parcels(i.sales(), i.parcels)


# Vacancy analytics.

def _periods(i: Inputs) -> DataFrame:
    from landledger.sources.manifest import manifest_periods
    return manifest_periods(i.manifests, "vacancy")


def vacancy_rate_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Share of addresses flagged vacant in each quarterly snapshot."""
    i = Inputs(spark, folder)
    return vac.vacancy_rate_by_quarter(i.panel(), _periods(i))


def vacancy_rate_by_zip_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Vacancy counts and rate per zip code and quarter."""
    return vac.vacancy_rate_by_zip_quarter(Inputs(spark, folder).panel())


def vacancy_transitions_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses moving between vacant and not from one snapshot to the next."""
    i = Inputs(spark, folder)
    return vac.transitions_by_quarter(i.panel(), _periods(i))


def route_reassignments_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses moved to another carrier route or walk sequence between snapshots."""
    i = Inputs(spark, folder)
    return vac.route_reassignments(i.panel(), _periods(i))


def nostat_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-quarter counts of rows flagged with each no-stat reason."""
    return vac.nostat_reason_counts(Inputs(spark, folder).panel())


def address_entries_exits_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses present, first seen and last seen in each snapshot."""
    i = Inputs(spark, folder)
    return vac.entries_exits(i.panel(), _periods(i))


def approx_distinct_addresses_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct address keys per snapshot, with the exact count beside it."""
    return vac.approx_distinct_by_quarter(Inputs(spark, folder).panel())


def current_vacancy_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each address's latest observed vacancy status and whether it is in the latest snapshot."""
    i = Inputs(spark, folder)
    return vac.current_status(i.panel(), _periods(i))


def vacant_spell_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of vacancy spell lengths in quarters, with open spells counted."""
    i = Inputs(spark, folder)
    return vac.vacant_spell_lengths(i.spells(), _periods(i))


def long_term_vacant_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses vacant now and continuously for at least eight quarters."""
    i = Inputs(spark, folder)
    return vac.long_term_vacant(i.spells(), _periods(i))


AS_OF = "2023-06-30"


def address_state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each address's spell state on a fixed date."""
    return vac.state_as_of(Inputs(spark, folder).spells(), AS_OF)


def top_vacant_streets(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 streets with the most vacant addresses in the latest snapshot."""
    i = Inputs(spark, folder)
    return vac.top_vacant_streets(i.panel(), i.unique_addresses(), _periods(i))


def snapshot_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Quarters missing from each address's history between its first and last appearance."""
    i = Inputs(spark, folder)
    return vac.snapshot_gaps(i.panel(), _periods(i))


# Incremental work.

def _geocode_source(i: Inputs) -> DataFrame:
    return geo.not_po_box(i.unique_addresses())


PENDING_BATCH_SIZE = 5000


# Link-derived, spatial and graph questions.

def _matches(i: Inputs) -> DataFrame:
    return _link(i).filter(F.col("match_score").isNotNull())


def _status(i: Inputs) -> DataFrame:
    return vac.current_status(i.panel(), _periods(i))


def sales_at_vacant_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Sales joined through the parcel link to the address state on the sale date."""
    i = Inputs(spark, folder)
    return vac.sales_at_vacant(i.sales(), _matches(i), i.spells())


def parcel_current_vacancy(spark: SparkSession, folder: str) -> DataFrame:
    """Per linked parcel: its addresses, those in the latest snapshot, and those vacant there."""
    i = Inputs(spark, folder)
    return vac.parcel_current_vacancy(_matches(i), _status(i))


def vacancy_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Located and currently vacant addresses per 0.01-degree grid cell."""
    i = Inputs(spark, folder)
    return spatial.grid_density(spatial.key_points(i.geocodes), _status(i))


def vacant_neighbors_within_radius(spark: SparkSession, folder: str) -> DataFrame:
    """For each currently vacant located address: located and vacant addresses within 200 m."""
    i = Inputs(spark, folder)
    return spatial.neighbours_within(spatial.key_points(i.geocodes), _status(i), 200.0)


def fuzzy_street_match_unlinked(spark: SparkSession, folder: str) -> DataFrame:
    """Second-pass link of unmatched addresses to parcels within two edits of the street name."""
    i = Inputs(spark, folder)
    unmatched = _link(i).filter(F.col("parcel_id").isNull())
    return linkage.fuzzy_street_matches(unmatched, linkage.normalize_parcels(i.parcels))


def address_parcel_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Connected clusters of addresses and parcels through every candidate component match."""
    return linkage.connected_clusters(*link_inputs(Inputs(spark, folder)))


def vacant_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of currently vacant addresses linked by steps of at most 50 m."""
    i = Inputs(spark, folder)
    vacant = _status(i).filter(F.col("in_latest") & F.col("vacant") & (F.col("address_key") != vac.SENTINEL_KEY))
    points = spatial.key_points(i.geocodes).join(vacant.select("address_key"), "address_key", "left_semi")
    return spatial.close_clusters(stored(points, "vacant-points"))


def vacancy_survival_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Share of vacancies still vacant after 1, 2, 4 and 8 quarters, per zip code."""
    i = Inputs(spark, folder)
    return vac.survival_by_zip(i.panel(), _periods(i))


def vacancy_around_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Vacancy rate of sold parcels' addresses by number of quarters before and after the sale."""
    i = Inputs(spark, folder)
    return vac.vacancy_around_sale(i.sales(), _matches(i), i.panel(), _periods(i))


def repeat_sales_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly price index per neighborhood, from parcels sold more than once."""
    return price_index.repeat_sales_price_index(Inputs(spark, folder).sales())


def parcel_link_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Match rate of the address-to-parcel link per zip code, with the parcels left over."""
    i = Inputs(spark, folder)
    addresses = stored(main_city_addresses(i.unique_addresses(), MAIN_CITY), "city-addresses")
    links = linkage.link(linkage.normalize_addresses(addresses), linkage.normalize_parcels(i.parcels))
    return linkage.link_by_zip(stored(links, "links"), addresses, i.parcels)


def ownership_history(spark: SparkSession, folder: str) -> DataFrame:
    """Who owned each parcel from when to when, and where a seller was not the known owner."""
    return parcel_history.ownership_history(Inputs(spark, folder).sales())


def owner_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Parcels per owner after the latest sales, and how many of them stand vacant."""
    i = Inputs(spark, folder)
    return parcel_history.owner_holdings(i.sales(), vac.parcel_current_vacancy(_matches(i), _status(i)))


def parcel_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each parcel's sales and the times its addresses fell vacant or were occupied again."""
    i = Inputs(spark, folder)
    return parcel_history.parcel_timeline(i.sales(), _matches(i), i.panel())


def vacant_addresses_by_span(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses that stood vacant at some time within each span of quarters, per zip code, from stored summaries."""
    i, store = Inputs(spark, folder), TableStore(spark, scratch_dir(spark, "tables"))
    jobs.summarize_new_quarters(spark, i, store)
    return summaries.vacant_by_span(store.read(jobs.SUMMARIES), _periods(i))


# Deliveries.

def load_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that newly delivered sales files add to the sales table, bad records left out."""
    i, store = Inputs(spark, folder), TableStore(spark, scratch_dir(spark, "tables"))
    jobs.load_sales(spark, i, store)
    before = store.version(jobs.SALES)
    jobs.load_delivered_sales(spark, i, store)
    added = store.read_added(jobs.SALES)
    return added if store.version(jobs.SALES) > before else added.limit(0)


def late_quarter_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The address histories after a quarter that was missing has arrived."""
    i, store = Inputs(spark, folder), TableStore(spark, scratch_dir(spark, "tables"))
    jobs.load_snapshots(spark, i, store)
    jobs.address_spells(spark, i, store)
    jobs.load_late_quarters(spark, i, store)
    return store.read(jobs.SPELLS)


def process_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows each published table lost and gained when the delivered files were loaded."""
    i, store = Inputs(spark, folder), TableStore(spark, scratch_dir(spark, "tables"))
    jobs.run(spark, folder, store, inputs=i)
    tables = {"sales": jobs.SALES, "panel": jobs.SNAPSHOTS, "spells": jobs.SPELLS, "addresses": jobs.ADDRESSES, "geocodes": jobs.GEOCODES, "links": jobs.LINKS}
    before = {table: store.version(table) for table in tables.values()}
    jobs.process_delivery(spark, i, store)
    rows = [(name, store.rows(table, before[table]), store.rows(table), *store.changed_rows(table, before[table], store.version(table))) for name, table in tables.items()]
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long, rows_removed long, rows_added long")


# Jobs run end to end.

def run_all_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the eight jobs in order into a fresh table store; one report row per job."""
    store = TableStore(spark, scratch_dir(spark, "tables"))
    results = jobs.run(spark, folder, store)
    return jobs.run_report(spark, results)


# Streams over the line tables.

def _stream_env(spark: SparkSession, folder: str, name: str):
    from landledger.sources.tables import stream_table
    from landledger.streaming.jobs import LINES_SCHEMA
    root = scratch_dir(spark, f"stream-{name}")
    return (Inputs(spark, folder), stream_table(spark, folder, name, LINES_SCHEMA),
            TableStore(spark, f"{root}/tables"), f"{root}/checkpoint")


def stream_spells_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The spell table maintained from snapshot lines read as a stream."""
    from landledger.streaming import jobs as sj
    i, lines, store, cp = _stream_env(spark, folder, "snapshot_lines")
    return sj.stream_spells(spark, lines, i.manifests, i.layouts, store, cp)


def stream_vacancy_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-quarter vacancy counts maintained from snapshot lines read as a stream."""
    from landledger.streaming import jobs as sj
    i, lines, store, cp = _stream_env(spark, folder, "snapshot_lines")
    return sj.stream_vacancy_counts(spark, lines, i.manifests, i.layouts, store, cp)


def stream_geocode_new_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Geocodes of addresses as they first appear in the streamed snapshot lines."""
    from landledger.streaming import jobs as sj
    i, lines, store, cp = _stream_env(spark, folder, "snapshot_lines")
    return sj.stream_geocodes(spark, lines, i.manifests, i.layouts, i.geocodes, i.geocode_cache, i.address_points,
                              store, cp)


def stream_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows loaded from sales lines read as a stream."""
    from landledger.streaming import jobs as sj
    i, lines, store, cp = _stream_env(spark, folder, "sales_lines")
    return sj.stream_sales(spark, lines, i.manifests, i.layouts, store, cp)


# Learned estimates.

def vacancy_next_quarter_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each address is vacant in the latest snapshot, learned from history before it."""
    from landledger.operators.models import vacancy_history_features, vacancy_next_quarter
    i = Inputs(spark, folder)
    history = i.shared("vacancy_history", lambda: vacancy_history_features(i.panel(), _periods(i)))
    return vacancy_next_quarter(history, _periods(i))


def sale_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated prices of recent sales from location, property class and date."""
    from landledger.operators.models import sale_price_model as _model
    return _model(Inputs(spark, folder).sales())


# Data quality.

def file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file quality profile of the vacancy snapshot files."""
    from landledger.operators.quality import file_profile as _profile
    from landledger.sources.manifest import layout_fields, layout_names, manifest_files
    i = Inputs(spark, folder)
    files = manifest_files(i.manifests, "vacancy")
    return reduce(DataFrame.unionByName, [
        _profile(files.filter(F.col("field_reference") == layout), i.snapshot_lines, layout_fields(i.layouts, layout))
        for layout in layout_names(files)])


def duplicate_quarter_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Address keys occurring more than once in one quarter, and whether the repeats agree."""
    from landledger.operators.quality import duplicate_quarter_keys as _dups
    return _dups(Inputs(spark, folder).panel())


def address_field_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Address keys whose address fields disagree across quarters."""
    from landledger.operators.quality import address_field_conflicts as _conflicts
    return _conflicts(Inputs(spark, folder).panel())
