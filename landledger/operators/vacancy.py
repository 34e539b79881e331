"""Vacancy analytics over the quarterly panel and the spell table.

Most questions are about an address key in a period, so the panel is first
reduced with partial aggregation to one row per (period, key) carrying
whether any row was vacant; distinct counts then become plain counts. Period
order comes from the manifest (a few dozen rows, broadcast after a size
check): each period is paired with the manifest period just before it, so a
missing quarter is bridged rather than treated as a change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


VACANT = "Y"
SENTINEL_KEY = 0
NOSTAT_FLAGS = {"new_growth": "no_stat__new_growth", "vacant": "no_stat__vacant",
                "throwback": "no_stat__throwback", "drop_apartments": "no_stat__drop_apartments",
                "general_nostat": "general_nostat_indicator"}


def is_vacant(col: str = "address_vacancy_indicator"):
    return F.coalesce(F.col(col) == VACANT, F.lit(False))


def period_index(periods: DataFrame) -> DataFrame:
    """Manifest periods numbered in start-date order, each with the previous period's start.

    ``periods`` has ``start_date, end_date`` and is small (one row per file),
    so numbering it in a single window partition is bounded by the manifest.
    """
    w = Window.orderBy("start_date")
    return (periods.select("start_date", "end_date").distinct()
            .withColumn("period_no", F.row_number().over(w))
            .withColumn("previous_start_date", F.lag("start_date").over(w)))


def latest_period(periods: DataFrame) -> tuple:
    """``(start_date, end_date)`` bounds of the manifest: latest start and latest end.

    Read on the driver from the small manifest (two scalars), then used as
    literals so the filters that use them push down.
    """
    return tuple(periods.agg(F.max("start_date").alias("s"), F.max("end_date").alias("e")).first())


def key_periods(panel: DataFrame, extra: dict | None = None) -> DataFrame:
    """One row per non-null key and period start: ``vacant`` (any 'Y' row) and optional aggregates."""
    aggs = [F.max(is_vacant()).alias("vacant")] + [v.alias(k) for k, v in (extra or {}).items()]
    return (panel.filter(F.col("address_key").isNotNull())
            .groupBy("start_date", "address_key").agg(*aggs))


def vacancy_rate_by_quarter(panel: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period with rows: distinct keys, distinct vacant keys and their ratio."""
    per = (key_periods(panel).groupBy("start_date")
           .agg(F.count(F.lit(1)).alias("addresses"), F.count_if("vacant").cast("bigint").alias("vacant")))
    p = (periods.select("start_date", "end_date").distinct())
    return (per.join(p, "start_date")
            .select("start_date", "end_date", "addresses", "vacant",
                    (F.col("vacant") / F.col("addresses")).alias("vacancy_rate")))


def vacancy_rate_by_zip_quarter(panel: DataFrame) -> DataFrame:
    """Per zip code (the row's own; null its own group) and period: keys, vacant keys, ratio."""
    per = (panel.filter(F.col("address_key").isNotNull())
           .groupBy("zip_code", "start_date", "address_key").agg(F.max(is_vacant()).alias("vacant")))
    return (per.groupBy("zip_code", "start_date")
            .agg(F.count(F.lit(1)).alias("addresses"), F.count_if("vacant").cast("bigint").alias("vacant"))
            .withColumn("vacancy_rate", F.col("vacant") / F.col("addresses")))


def _paired(kp: DataFrame, periods: DataFrame) -> DataFrame:
    """Each key's row in a period joined to its row in the previous manifest period."""
    idx = (period_index(periods).select("start_date", "previous_start_date"))
    cur = kp.join(idx, "start_date").filter(F.col("previous_start_date").isNotNull())
    prev = kp.select(*[F.col(c).alias(f"prev_{c}") for c in kp.columns])
    return cur.join(prev, (F.col("address_key") == F.col("prev_address_key"))
                    & (F.col("previous_start_date") == F.col("prev_start_date")))


def transitions_by_quarter(panel: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period after the first: keys moving between vacant and not since the previous period."""
    pairs = _paired(key_periods(panel), periods)
    v, pv = F.col("vacant"), F.col("prev_vacant")
    counts = pairs.groupBy("start_date", "previous_start_date").agg(
        F.count_if(v & ~pv).cast("bigint").alias("became_vacant"),
        F.count_if(~v & pv).cast("bigint").alias("became_occupied"),
        F.count_if(v & pv).cast("bigint").alias("stayed_vacant"),
        F.count_if(~v & ~pv).cast("bigint").alias("stayed_occupied"))
    idx = (period_index(periods).filter(F.col("previous_start_date").isNotNull())
                               .select("start_date", "previous_start_date"))
    zero = F.lit(0).cast("bigint")
    return (idx.join(counts, ["start_date", "previous_start_date"], "left")
            .select("start_date", "previous_start_date",
                    *[F.coalesce(F.col(c), zero).alias(c) for c in
                      ("became_vacant", "became_occupied", "stayed_vacant", "stayed_occupied")]))


def route_reassignments(panel: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period after the first: keys compared with the previous period, and route or walk changes."""
    kp = key_periods(panel, {"route": F.min("route_num"), "walk": F.min("walk_sequence")})
    pairs = _paired(kp, periods)
    counts = pairs.groupBy("start_date").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(~F.col("route").eqNullSafe(F.col("prev_route"))).cast("bigint").alias("route_changed"),
        F.count_if(~F.col("walk").eqNullSafe(F.col("prev_walk"))).cast("bigint").alias("walk_changed"))
    idx = (period_index(periods).filter(F.col("previous_start_date").isNotNull())
                               .select("start_date"))
    zero = F.lit(0).cast("bigint")
    return idx.join(counts, "start_date", "left").select(
        "start_date", *[F.coalesce(F.col(c), zero).alias(c) for c in ("compared", "route_changed", "walk_changed")])


def nostat_reason_counts(panel: DataFrame) -> DataFrame:
    """Per period: all panel rows and the rows flagged 'Y' for each no-stat reason."""
    return panel.groupBy("start_date").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c) == VACANT).cast("bigint").alias(k) for k, c in NOSTAT_FLAGS.items()])


def entries_exits(panel: DataFrame, periods: DataFrame) -> DataFrame:
    """Per manifest period: keys present, keys first seen there and keys last seen there."""
    kp = key_periods(panel)
    present = kp.groupBy("start_date").agg(F.count(F.lit(1)).alias("present"))
    span = kp.groupBy("address_key").agg(F.min("start_date").alias("first_seen"), F.max("start_date").alias("last_seen"))
    entered = span.groupBy(F.col("first_seen").alias("start_date")).agg(F.count(F.lit(1)).alias("entered"))
    left = span.groupBy(F.col("last_seen").alias("start_date")).agg(F.count(F.lit(1)).alias("last_seen_here"))
    zero = F.lit(0).cast("bigint")
    starts = (periods.select("start_date").distinct())
    return (starts.join(present, "start_date", "left").join(entered, "start_date", "left")
            .join(left, "start_date", "left")
            .select("start_date", *[F.coalesce(F.col(c), zero).alias(c) for c in ("present", "entered", "last_seen_here")]))


def approx_distinct_by_quarter(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per period: HyperLogLog++ estimate of distinct non-null keys, next to the exact count."""
    keyed = panel.filter(F.col("address_key").isNotNull())
    approx = keyed.groupBy("start_date").agg(F.approx_count_distinct("address_key", rsd).alias("approx_addresses"))
    exact = keyed.select("start_date", "address_key").distinct().groupBy("start_date").agg(
        F.count(F.lit(1)).alias("exact_addresses"))
    return approx.join(exact, "start_date")


def current_status(panel: DataFrame, periods: DataFrame) -> DataFrame:
    """Per non-null key: latest period seen, whether vacant there, and whether that is the latest period."""
    kp = key_periods(panel)
    latest = kp.groupBy("address_key").agg(F.max_by(F.struct("start_date", "vacant"), "start_date").alias("_l"))
    last_start, _ = latest_period(periods)
    return latest.select("address_key", F.col("_l.start_date").alias("last_seen"), F.col("_l.vacant").alias("vacant"),
                         (F.col("_l.start_date") == F.lit(last_start)).alias("in_latest"))


def _spell_period_counts(spells: DataFrame, periods: DataFrame) -> DataFrame:
    """Spells with the number of manifest periods whose start lies within the spell (gaps count).

    Period numbers come from the small period index; the count is the number
    of period starts up to the spell's end minus those before its start, found
    with two equi-joins on a cumulative table of distinct start dates.
    """
    idx = period_index(periods)
    starts = idx.select("start_date", "period_no")
    # For any date d: periods with start <= d equals the period_no of the last start <= d.
    # Spell starts are period starts; spell ends are period ends, whose own start is <= end.
    ends = (idx.select(F.col("end_date").alias("_e"), F.col("period_no").alias("_end_no")))
    begins = (starts.select(F.col("start_date").alias("_s"), F.col("period_no").alias("_start_no")))
    return (spells.join(begins, F.col("start_date") == F.col("_s"), "left")
            .join(ends, F.col("end_date") == F.col("_e"), "left")
            .withColumn("quarters", (F.col("_end_no") - F.col("_start_no") + 1).cast("int"))
            .drop("_s", "_e", "_start_no", "_end_no"))


def vacant_spell_lengths(spells: DataFrame, periods: DataFrame) -> DataFrame:
    """Distribution of vacant spell lengths in manifest periods, with how many are still open."""
    _, last_end = latest_period(periods)
    vac = spells.filter(F.col("address_key").isNotNull() & (F.col("address_vacancy_indicator") == VACANT))
    sized = _spell_period_counts(vac, periods)
    return (sized.groupBy(F.col("quarters").alias("length_quarters"))
            .agg(F.count(F.lit(1)).alias("n_spells"),
                 F.count_if(F.col("end_date") == F.lit(last_end)).cast("bigint").alias("n_open")))


def long_term_vacant(spells: DataFrame, periods: DataFrame, min_quarters: int = 8) -> DataFrame:
    """Keys whose latest spell is vacant, still open, and at least ``min_quarters`` periods long."""
    _, last_end = latest_period(periods)
    keyed = spells.filter(F.col("address_key").isNotNull() & (F.col("address_key") != SENTINEL_KEY))
    last = keyed.groupBy("address_key").agg(
        F.max_by(F.struct("start_date", "end_date", "address_vacancy_indicator"), "start_date").alias("_s"))
    last = last.select("address_key", "_s.*")
    sized = _spell_period_counts(last, periods)
    return (sized.filter((F.col("address_vacancy_indicator") == VACANT) & (F.col("end_date") == F.lit(last_end))
                         & (F.col("quarters") >= min_quarters))
            .select("address_key", F.col("start_date").alias("vacant_since"), "quarters"))


def state_as_of(spells: DataFrame, as_of: str) -> DataFrame:
    """Each key's spell covering ``as_of`` (spells of one key never overlap)."""
    d = F.lit(as_of).cast("date")
    return (spells.filter(F.col("address_key").isNotNull() & (F.col("start_date") <= d) & (F.col("end_date") >= d))
            .select("address_key", "start_date", "end_date", "address_vacancy_indicator",
                    "general_nostat_indicator", "record_type_code"))


def top_vacant_streets(panel: DataFrame, addresses: DataFrame, periods: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` streets with the most vacant addresses in the latest period (a top-k report)."""
    last_start, _ = latest_period(periods)
    kp = key_periods(panel.filter(F.col("start_date") == F.lit(last_start))).filter(F.col("address_key") != SENTINEL_KEY)
    street = F.upper(F.trim(F.col("street_name")))
    named = (addresses.filter(F.col("address_key").isNotNull()).select("address_key", street.alias("street"))
             .filter(F.col("street").isNotNull() & (F.col("street") != "PO BOX")))
    per = (kp.join(named, "address_key").groupBy("street")
           .agg(F.count_if("vacant").cast("bigint").alias("vacant_addresses"),
                F.count(F.lit(1)).alias("addresses")))
    top = per.orderBy(F.col("vacant_addresses").desc(), F.col("street").asc()).limit(n)
    w = Window.orderBy(F.col("vacant_addresses").desc(), F.col("street").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), F.col("street").alias("street_name"),
                      "vacant_addresses", "addresses")


def snapshot_gaps(panel: DataFrame, periods: DataFrame) -> DataFrame:
    """Manifest periods strictly inside a key's first and last appearance where it has no row.

    Each key's span is expanded over the period numbers it covers (at most the
    number of manifest periods per key), then present periods are removed with
    an anti-join on (key, period).
    """
    idx = period_index(periods)
    kp = key_periods(panel).select("start_date", "address_key")
    nums = (idx.select("start_date", "period_no"))
    numbered = kp.join(nums, "start_date")
    span = numbered.groupBy("address_key").agg(F.min("period_no").alias("_lo"), F.max("period_no").alias("_hi"))
    inside = (span.filter(F.col("_hi") - F.col("_lo") > 1)
              .select("address_key", F.explode(F.sequence(F.col("_lo") + 1, F.col("_hi") - 1)).alias("period_no")))
    missing = inside.join(numbered.select("address_key", "period_no"), ["address_key", "period_no"], "left_anti")
    back = (idx.select("period_no", F.col("start_date").alias("missing_start_date"),
                                           F.col("end_date").alias("missing_end_date")))
    return missing.join(back, "period_no").select("address_key", "missing_start_date", "missing_end_date")


def quarter_number(d) -> "F.Column":
    """Calendar quarters since year 0: a join bucket for dates."""
    return F.year(d) * 4 + F.quarter(d) - 1


def sales_at_vacant(sales: DataFrame, matches: DataFrame, spells: DataFrame) -> DataFrame:
    """Sales joined through parcel matches to the address spell covering the sale date.

    The date condition is a range, so each spell is expanded over the calendar
    quarters it touches (spells of one key never overlap, so a key has few
    spells per quarter) and the sale joins on (address key, quarter) before
    the exact range test; a key with many spells and many sales never forms
    all pairs.
    """
    s = (sales.filter(F.col("sale_id").isNotNull() & F.col("parcel_id").isNotNull() & F.col("sale_date").isNotNull())
         .select("sale_id", "parcel_id", "sale_date").distinct())
    linked = s.join(matches.select("parcel_id", "address_key").distinct(), "parcel_id")
    sp = (spells.filter(F.col("address_key").isNotNull())
          .select("address_key", "start_date", "end_date", "address_vacancy_indicator")
          .withColumn("q", F.explode(F.sequence(quarter_number(F.col("start_date")), quarter_number(F.col("end_date"))))))
    return (linked.withColumn("q", quarter_number(F.col("sale_date"))).join(sp, ["address_key", "q"])
            .filter((F.col("start_date") <= F.col("sale_date")) & (F.col("sale_date") <= F.col("end_date")))
            .select("sale_id", "parcel_id", "sale_date", "address_key",
                    F.coalesce(F.col("address_vacancy_indicator") == VACANT, F.lit(False)).alias("vacant_at_sale")))


def parcel_current_vacancy(matches: DataFrame, status: DataFrame) -> DataFrame:
    """Per matched parcel: matched keys, keys in the latest snapshot, and those vacant there."""
    m = matches.select("parcel_id", "address_key").distinct()
    joined = m.join(status, "address_key", "left")
    return joined.groupBy("parcel_id").agg(
        F.count(F.lit(1)).alias("n_addresses"),
        F.count_if(F.coalesce(F.col("in_latest"), F.lit(False))).cast("bigint").alias("n_in_latest"),
        F.count_if(F.coalesce(F.col("in_latest") & F.col("vacant"), F.lit(False))).cast("bigint").alias("n_vacant"))


def survival_by_zip(panel: DataFrame, periods: DataFrame, steps: tuple[int, ...] = (1, 2, 4, 8)) -> DataFrame:
    """Per zip code and number of quarters: vacancies observed that long, and those that lasted as long.

    A vacancy is a run of vacant periods among those where its key has rows. One that is still open counts only up to
    the key's last period, so that later quarters, where nobody looked, don't count as an end.
    """
    numbers = period_index(periods).select("start_date", "period_no")
    seen = key_periods(panel.filter(F.col("address_key") != SENTINEL_KEY), {"zip_code": F.min(F.when(is_vacant(), F.col("zip_code")))}).join(numbers, "start_date")
    by_key = Window.partitionBy("address_key")
    starts = F.col("vacant") & ~F.lag("vacant", 1, False).over(by_key.orderBy("period_no"))
    runs = (seen.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(by_key.orderBy("period_no")))
            .withColumn("last_seen", F.max("period_no").over(by_key)).filter("vacant").groupBy("address_key", "run")
            .agg(F.min("period_no").alias("first"), F.max("period_no").alias("last"), F.max("last_seen").alias("last_seen"), F.min("zip_code").alias("zip_code")))
    counted = (runs.withColumn("quarters", F.explode(F.array(*map(F.lit, steps)))).groupBy("zip_code", "quarters")
               .agg(F.count_if(F.col("last_seen") >= F.col("first") + F.col("quarters")).alias("followed"),
                    F.count_if(F.col("last") >= F.col("first") + F.col("quarters")).alias("still_vacant")))
    return counted.withColumn("survival_share", F.when(F.col("followed") > 0, F.col("still_vacant") / F.col("followed")))


def vacancy_around_sale(sales: DataFrame, links: DataFrame, panel: DataFrame, periods: DataFrame) -> DataFrame:
    """Vacancy rate of sold parcels' addresses by number of periods since the sale (0: that of the sale).

    ``links`` has ``address_key`` and ``parcel_id``. Sales are counted per parcel and period, then per address and period,
    before they meet the panel, so a parcel with very many sales adds no more rows than the manifest has periods.
    """
    numbers = period_index(periods)
    days = numbers.select(F.explode(F.sequence("start_date", "end_date")).alias("sale_date"), F.col("period_no").alias("sold_no"))
    sold = sales.select("sale_id", "parcel_id", "sale_date").dropna().distinct().join(days, "sale_date").groupBy("parcel_id", "sold_no").agg(F.count(F.lit(1)).alias("n"))
    addresses = links.filter(F.col("address_key") != SENTINEL_KEY).select("address_key", "parcel_id")
    sold = addresses.join(sold, "parcel_id").groupBy("address_key", "sold_no").agg(F.sum("n").alias("n"))
    seen = key_periods(panel).join(numbers.select("start_date", "period_no"), "start_date")
    offset = (F.col("period_no") - F.col("sold_no")).cast("int").alias("quarter_offset")
    return (sold.join(seen, "address_key").groupBy(offset)
            .agg(F.sum("n").alias("observations"), F.sum(F.when(F.col("vacant"), F.col("n")).otherwise(0)).alias("vacant"))
            .withColumn("vacancy_rate", F.col("vacant") / F.col("observations")))
