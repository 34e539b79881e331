"""The small tables with nulls, repeated rows, repeated keys and a layout field without a width."""

import os

import pytest

from landledger.operators import analytics_sql, panel_sql
from landledger.plans import queries
from tests.oracle import assert_matches, assert_same_rows, walk_histories


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize("name,reference", [
    ("load_snapshots", panel_sql.PANEL_SQL),
    ("unique_addresses", panel_sql.UNIQUE_ADDRESSES_SQL),
    ("vacancy_transitions_by_quarter", analytics_sql.VACANCY_TRANSITIONS_BY_QUARTER_SQL),
    ("geocode_pending", analytics_sql.GEOCODE_PENDING_SQL),
])
def test_odd_tables_match_reference(spark, odd, name, reference):
    assert_matches(getattr(queries, name)(spark, odd), odd, reference)


def test_odd_spells_match_a_walk_over_sorted_rows(spark, odd):
    assert_same_rows(queries.address_spells(spark, odd), walk_histories(odd)[1])
