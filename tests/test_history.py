from landledger.operators import panel_sql
from landledger.operators.history import collapse_entities
from landledger.plans import jobs, queries
from landledger.plans.inputs import Inputs
from landledger.sources.store import TableStore
from tests.oracle import assert_matches, assert_same_rows, walk_histories


def test_panel_matches_reference(spark, sf01):
    assert_matches(queries.load_snapshots(spark, sf01), sf01, panel_sql.PANEL_SQL)


def test_unique_addresses_match_reference(spark, sf01):
    assert_matches(queries.unique_addresses(spark, sf01), sf01, panel_sql.UNIQUE_ADDRESSES_SQL)


def test_spells_and_flags_match_a_walk_over_sorted_rows(spark, sf01):
    flags, spells = walk_histories(sf01)
    assert_same_rows(queries.address_spells(spark, sf01), spells)
    assert_same_rows(queries.state_change_flags(spark, sf01), flags)


def test_spells_move_rows_by_date_and_then_by_key_only(spark, sf01):
    plan = queries.address_spells(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(") == 2


def test_panel_load_parses_lines_once(spark, sf01, scratch_dir, monkeypatch):
    inputs = Inputs(spark, sf01)
    report = queries.snapshot_validation_report(spark, sf01).filter("failed_count > 0").collect()
    monkeypatch.setattr(jobs, "snapshot_validation", None)  # a second pass over the lines would call it
    store = TableStore(spark, scratch_dir)
    assert jobs.load_snapshots(spark, inputs, store).details["failed_conversions"] == {r.column_name: r.failed_count for r in report}
    assert_same_rows(store.read(jobs.SNAPSHOTS), queries.load_snapshots(spark, sf01).collect())


def test_addresses_are_rebuilt_from_fitting_spells(spark, sf001, scratch_dir, monkeypatch):
    inputs, store, read = Inputs(spark, sf001), TableStore(spark, scratch_dir + "/tables"), []
    monkeypatch.setattr(jobs, "collapse_entities", lambda rows: read.append(rows.inputFiles()) or collapse_entities(rows))
    store.replace(jobs.SNAPSHOTS, inputs.panel())
    jobs.unique_addresses(spark, inputs, store)
    jobs.address_spells(spark, inputs, store)
    jobs.unique_addresses(spark, inputs, store)
    store.append(jobs.SNAPSHOTS, store.read(jobs.SNAPSHOTS).limit(5))
    jobs.unique_addresses(spark, inputs, store)
    assert [{f"/{jobs.SPELLS}/" in file for file in files} for files in read] == [{False}, {True}, {False}]
    assert store.changed_rows(jobs.ADDRESSES, 1, 2) == (0, 0) and store.rows(jobs.ADDRESSES) > 0
