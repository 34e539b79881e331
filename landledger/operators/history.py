"""Address histories: one row per address, and type-2 spells of unchanged state.

Spells follow gaps-and-islands rules. Within an address key (null keys form
one key), rows are ordered by ``start_date`` and then by the tracked state
columns, nulls first. A row is flagged when its state differs null-safely from
the previous row's (a first row unless its state is all null). A row's island
is the running sum of flags over the key's rows dated at or before it, so rows
that share a date share an island; a spell is one key and island.

Skew-safe plan. A row-level window partitioned by the key would put a hot key
(the sentinel ``0`` carries many unrelated addresses, and all null keys are
one key) into a single task. The island rules only depend on what happens per
key and date, so rows are dealt out by key and date, and there reduced to one
row per distinct state and then to one row per key and date. Both steps share
that one shuffle and its order. Only the reduced table, with at most one row
per key and period, is windowed by key:

* within one date, distinct states sorted ascending each start with a flag,
  except the first, whose flag compares it with the previous date's last
  (greatest) state; so a date contributes ``n_states - 1 + first_flag``;
* every column of a spell is a minimum or maximum, so it is the minimum or
  maximum of the per-date partial results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.sources.scratch import stored

KEY = "address_key"

# The eight address columns carried into both collapses.
ADDRESS_COLUMNS = ["street_num", "street_pre_directional", "street_name", "street_post_directional",
                   "street_suffix", "city_name", "state_code", "zip_code"]

# The 14 tracked state columns, in output (and ordering) order; a change in any starts a spell.
TRACKED_COLUMNS = ["address_vacancy_indicator", "throw_back_indicator", "seasonal_delivery_indicator",
                   "drop_indicator", "delivery_point_usage_code", "record_type_code", "no_stat__new_growth",
                   "no_stat__vacant", "no_stat__throwback", "no_stat__drop_apartments",
                   "general_nostat_indicator", "route_num", "walk_sequence", "congressional_district_number"]

# Columns that are only aggregated into a spell, never compared.
CARRIED_COLUMNS = ["dnd_indicator", "college_indicator", "address_style_flag", "simplify_address_count"]

SPELL_COLUMNS = [KEY, "start_date", "end_date", *ADDRESS_COLUMNS, *TRACKED_COLUMNS, *CARRIED_COLUMNS]


def collapse_entities(panel: DataFrame, key: str = KEY, columns: list[str] | None = None) -> DataFrame:
    """One row per key: earliest start, latest end and the minimum of each column on its own.

    Each column's minimum ignores nulls and is independent of the others, so an
    address that changed can combine values from different quarters. Text is
    compared by code point. Partial aggregation makes a hot key cheap.
    """
    cols = ADDRESS_COLUMNS if columns is None else columns
    return panel.groupBy(key).agg(F.min("start_date").alias("start_date"),
                                  F.max("end_date").alias("end_date"),
                                  *[F.min(c).alias(c) for c in cols])


def _state(tracked: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in tracked])


def state_groups(panel: DataFrame, key: str = KEY, tracked: list[str] | None = None,
                 others: list[str] | None = None, lineage: tuple[str, ...] = ()) -> DataFrame:
    """One row per key, date and distinct tracked state, with partial spell aggregates.

    ``lineage`` names columns identifying a panel row; their smallest value per
    group is kept as ``first_row`` so callers can single out one row per group.
    """
    tracked = TRACKED_COLUMNS if tracked is None else tracked
    others = ADDRESS_COLUMNS + CARRIED_COLUMNS if others is None else others
    extra = [F.min(F.struct(*lineage)).alias("first_row")] if lineage else []
    return (panel.select(key, "start_date", "end_date", _state(tracked).alias("state"), *others, *lineage)
            .repartition(key, "start_date").groupBy(key, "start_date", "state")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.max("end_date").alias("end_date"),
                 *[F.min(c).alias(c) for c in others], *extra))


def date_islands(groups: DataFrame, key: str = KEY, tracked: list[str] | None = None,
                 others: list[str] | None = None) -> DataFrame:
    """One row per key and date with its flag total, island number and partial aggregates.

    Most dates of a key have one state, which their tracked columns hold already. Only other dates carry their first
    and last state with them when rows are moved and sorted by key.
    """
    tracked = TRACKED_COLUMNS if tracked is None else tracked
    others = ADDRESS_COLUMNS + CARRIED_COLUMNS if others is None else others
    several = F.count(F.lit(1)) > 1
    per_date = (groups.groupBy(key, "start_date")
                .agg(F.count(F.lit(1)).alias("n_states"),
                     F.when(several, F.min("state")).alias("first_state"), F.when(several, F.max("state")).alias("last_state"),
                     F.max("end_date").alias("end_date"),
                     *[F.min(f"state.{c}").alias(c) for c in tracked],
                     *[F.min(c).alias(c) for c in others]))
    by_key = Window.partitionBy(key).orderBy("start_date")
    only_state = F.struct(*[F.lag(c).over(by_key).alias(c) for c in tracked])  # all null before a key's first date
    previous = F.coalesce(F.lag("last_state").over(by_key), only_state)
    return (per_date.withColumn("previous", previous)
            .withColumn("first_state", F.coalesce("first_state", _state(tracked)))
            .withColumn("first_flag", F.when(F.col("first_state") == F.col("previous"), F.lit(0)).otherwise(F.lit(1)))
            .withColumn("date_flags", F.col("n_states") - 1 + F.col("first_flag"))
            .withColumn("island", F.sum("date_flags").over(
                by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("bigint")))


def merge_state_groups(groups: DataFrame, key: str = KEY, tracked: list[str] | None = None,
                       others: list[str] | None = None) -> DataFrame:
    """Combine partial state groups (for example from several batches) into one row per group."""
    others = ADDRESS_COLUMNS + CARRIED_COLUMNS if others is None else others
    return (groups.repartition(key, "start_date").groupBy(key, "start_date", "state")
            .agg(F.sum("n_rows").alias("n_rows"), F.max("end_date").alias("end_date"),
                 *[F.min(c).alias(c) for c in others]))


def spells_from_groups(groups: DataFrame, key: str = KEY, tracked: list[str] | None = None,
                       address: list[str] | None = None, carried: list[str] | None = None) -> DataFrame:
    """Spells from the per (key, date, state) partial aggregates of ``state_groups``."""
    tracked = TRACKED_COLUMNS if tracked is None else tracked
    address = ADDRESS_COLUMNS if address is None else address
    carried = CARRIED_COLUMNS if carried is None else carried
    dates = date_islands(groups, key, tracked, address + carried)
    return (dates.groupBy(key, "island")
            .agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"),
                 *[F.min(c).alias(c) for c in address + tracked + carried])
            .select(key, "start_date", "end_date", *address, *tracked, *carried))


def collapse_spells(panel: DataFrame, key: str = KEY, tracked: list[str] | None = None,
                    address: list[str] | None = None, carried: list[str] | None = None) -> DataFrame:
    """Type-2 spells: one row per key and run of unchanged tracked state.

    Columns: key, earliest start, latest end, then the minimum of every address,
    tracked and carried column over the spell's rows (nulls ignored). Missing
    quarters do not split a spell; neither do changes in address or carried
    columns.
    """
    tracked = TRACKED_COLUMNS if tracked is None else tracked
    address = ADDRESS_COLUMNS if address is None else address
    carried = CARRIED_COLUMNS if carried is None else carried
    groups = state_groups(panel, key, tracked, address + carried)
    return spells_from_groups(groups, key, tracked, address, carried)


def state_change_flags(panel: DataFrame, key: str = KEY, tracked: list[str] | None = None,
                       lineage: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """Every panel row with ``state_changed`` (0/1) and its running ``island``.

    ``panel`` must carry ``lineage`` columns that identify each row. Among rows
    that are identical in key, date and state only the first (by lineage) can
    carry a flag; that group's flag is 1 unless its state is the date's first
    state, which takes the date's comparison with the previous date. The flags
    are computed on the reduced tables and joined back to the rows on
    ``(key, date, state)``; adaptive execution splits a skewed join partition.
    """
    tracked = TRACKED_COLUMNS if tracked is None else tracked
    groups = state_groups(panel, key, tracked, others=[], lineage=lineage)
    dates = date_islands(groups, key, tracked, others=[]).select(
        F.col(key).alias("_k"), F.col("start_date").alias("_d"), "first_state", "first_flag", "island")
    group_flags = (groups.join(dates, F.col(key).eqNullSafe(F.col("_k")) & (F.col("start_date") == F.col("_d")))
                   .select(F.col(key).alias("_gk"), F.col("start_date").alias("_gd"), F.col("state").alias("_gs"),
                           "first_row", "island",
                           F.when(F.col("state") == F.col("first_state"), F.col("first_flag"))
                           .otherwise(F.lit(1)).alias("group_flag")))
    rows = panel.withColumn("_state", _state(tracked)).withColumn("_row", F.struct(*lineage))
    joined = rows.join(group_flags, F.col(key).eqNullSafe(F.col("_gk")) & (F.col("start_date") == F.col("_gd"))
                       & (F.col("_state") == F.col("_gs")))
    flag = F.when(F.col("_row") == F.col("first_row"), F.col("group_flag")).otherwise(F.lit(0)).cast("int")
    return joined.select(key, "start_date", *tracked, flag.alias("state_changed"), "island")


def _placed_rows(spells: DataFrame, history: DataFrame, new_rows: DataFrame, key: str) -> DataFrame:
    """New rows with the start ``_at`` of the spell that they fall in, and whether they are ``_steady``: repeat its state.

    A key with several rows on one date has none: its spells can hold several states, of which they only keep the minimum
    of each column.
    """
    dates = history.select(key, "start_date").unionByName(new_rows.select(key, "start_date"))
    crowded = dates.groupBy(key, "start_date").count().filter("count > 1").select(F.col(key).alias("_crowded")).distinct()
    until = F.lead("start_date").over(Window.partitionBy(key).orderBy("start_date"))
    known = spells.select(F.col(key).alias("_key"), F.col("start_date").alias("_at"), until.alias("_until"), _state(TRACKED_COLUMNS).alias("_known"))
    within = (F.col("start_date") >= F.col("_at")) & (F.col("_until").isNull() | (F.col("start_date") < F.col("_until")))
    steady = F.col("_crowded").isNull() & F.coalesce(_state(TRACKED_COLUMNS) == F.col("_known"), F.lit(False))
    return (new_rows.join(known, (F.col(key) == F.col("_key")) & within, "left").join(crowded, F.col(key) == F.col("_crowded"), "left")
            .select(key, "start_date", "end_date", *ADDRESS_COLUMNS, *CARRIED_COLUMNS, "_at", steady.alias("_steady")))


def merge_spells(spells: DataFrame, history: DataFrame, new_rows: DataFrame, key: str = KEY) -> DataFrame:
    """The spell table after adding panel rows of any period, late ones too, equal to a full rebuild.

    Most new rows repeat the state that their address is known to have had at that time. Where this holds for all new rows
    of a key, its spells stay, and those that the rows fall in take over their values. The other keys are recomputed from
    the start of the spell that their first new row falls in, from the panel rows (read from ``history`` with a semi-join
    on these keys) plus the new rows; recomputing from a spell boundary gives the same grouping as recomputing from the
    key's first row. Rows placed and keys to recompute are stored, so that Spark knows how few they are.
    """
    placed = stored(_placed_rows(spells, history, new_rows, key), "placed-rows")
    changed = placed.groupBy(F.col(key).alias("_lk")).agg(F.min("start_date").alias("_from"), F.every("_steady").alias("_steady")).filter("NOT _steady")
    starts = spells.select(F.col(key).alias("_sk"), F.col("start_date").alias("_start"))
    last_keyed = stored(changed.join(starts, F.col("_lk").eqNullSafe(F.col("_sk")) & (F.col("_start") <= F.col("_from")), "left")
                        .groupBy("_lk").agg(F.coalesce(F.max("_start"), F.min("_from")).alias("_last_start")), "changed-keys")
    same_key = F.col(key).eqNullSafe(F.col("_lk"))
    again = same_key & (F.col("start_date") >= F.col("_last_start"))
    gains = (placed.join(last_keyed, same_key, "left_anti").groupBy(F.col(key).alias("_gk"), "_at")
             .agg(F.max("end_date").alias("_end_date"), *[F.min(c).alias(f"_{c}") for c in ADDRESS_COLUMNS + CARRIED_COLUMNS]))
    kept = (spells.join(last_keyed, again, "left_anti")
            .join(gains, (F.col(key) == F.col("_gk")) & (F.col("start_date") == F.col("_at")), "left")
            .withColumns({"end_date": F.greatest("end_date", "_end_date"), **{c: F.least(c, f"_{c}") for c in ADDRESS_COLUMNS + CARRIED_COLUMNS}}))
    suffix = (history.join(last_keyed, again, "left_semi")
              .unionByName(new_rows.join(last_keyed, same_key, "left_semi").select(*history.columns)))
    return kept.select(*SPELL_COLUMNS).unionByName(collapse_spells(suffix))
