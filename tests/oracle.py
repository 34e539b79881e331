"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as multisets."""

import glob
import math
import os
import re

import duckdb
import pandas as pd

from landledger.operators.history import ADDRESS_COLUMNS, CARRIED_COLUMNS, TRACKED_COLUMNS
from landledger.operators.panel_sql import PANEL_SQL


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if isinstance(v, dict):
        return (1, tuple(_norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return (1, tuple(_norm(x) for x in v.asDict().values()))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (1, v)
    try:
        from decimal import Decimal
        if isinstance(v, Decimal):
            return (1, round(float(v), 6))
    except ImportError:
        pass
    return (1, str(v))


def rows_of_spark(df):
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql):
    return sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def walk_histories(folder):
    """Every panel row with its change flag and island number, and the spells they form, one address at a time in plain Python."""
    con = duck(folder)
    found = con.execute(PANEL_SQL)
    names = [c[0] for c in found.description]
    histories = {}
    for values in found.fetchall():
        row = dict(zip(names, values))
        histories.setdefault(row["address_key"], []).append(row)
    flags, spells = [], []
    for key, rows in histories.items():
        def state(row):
            return [(row[c] is not None, row[c]) for c in TRACKED_COLUMNS]

        rows.sort(key=lambda r: (r["start_date"], [(known, v if known else 0) for known, v in state(r)]))
        changes, last, by_date = 0, None, {}
        for row in rows:
            row["changed"] = int(any(v is not None for v in map(row.get, TRACKED_COLUMNS))) if last is None else int(state(row) != state(last))
            changes += row["changed"]
            by_date[row["start_date"]] = changes
            last = row
        runs = {}
        for row in rows:
            island = by_date[row["start_date"]]
            flags.append([key, row["start_date"], *(row[c] for c in TRACKED_COLUMNS), row["changed"], island])
            runs.setdefault(island, []).append(row)
        for run in runs.values():
            least = [min((r[c] for r in run if r[c] is not None), default=None) for c in ADDRESS_COLUMNS + TRACKED_COLUMNS + CARRIED_COLUMNS]
            spells.append([key, min(r["start_date"] for r in run), max(r["end_date"] for r in run), *least])
    return flags, spells


def assert_same_rows(df, rows):
    got, want = rows_of_spark(df), sorted(tuple(_norm(x) for x in r) for r in rows)
    assert len(got) == len(want)
    assert [(a, b) for a, b in zip(got, want) if a != b][:1] == []


def assert_matches(df, folder, sql):
    got = rows_of_spark(df)
    con = duck(folder)
    if re.search(r"FROM spells\b", sql):
        columns = ["address_key", "start_date", "end_date", *ADDRESS_COLUMNS, *TRACKED_COLUMNS, *CARRIED_COLUMNS]
        con.register("spells", pd.DataFrame(walk_histories(folder)[1], columns=columns).convert_dtypes())
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    diffs = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[0]}"
