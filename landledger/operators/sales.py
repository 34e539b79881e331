"""Assessor sales: typed load from CSV lines, validation, and sales analytics.

The layout maps CSV headers to output columns in ordinal order; the period
columns come from the manifest row of the file. An empty field is null, other
text is kept exactly. Integers, decimals, numbers and ISO dates are parsed
with guarded expressions, so a bad value is null rather than a failed job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions.text import decimal_text, integer_text_to_long, iso_date, number_text
from landledger.sources.delimited import field_by_name, with_headers
from landledger.sources.manifest import layout_fields, layout_names, manifest_files

SALES = "assessors_sales"

# Types of the sales table; unlisted columns are text.
SALES_TYPES = {
    "sale_id": "bigint",
    "sale_date": "date",
    "amt_sale_price": "decimal(14,2)",
    "sale_number": "bigint",
    "pct_property_transferred": "double",
    "longitude": "double",
    "latitude": "double",
    "start_date": "date",
    "end_date": "date",
}

PERIOD = ["start_date", "end_date"]


def _convert(text, type_name: str):
    if type_name == "bigint":
        return integer_text_to_long(text)
    if type_name == "date":
        return iso_date(text)
    if type_name.startswith("decimal"):
        p, s = type_name[len("decimal("):-1].split(",")
        return decimal_text(text, int(p), int(s))
    if type_name == "double":
        return number_text(text)
    return text


def sales_files(manifests: DataFrame, loaded_periods: DataFrame | None = None) -> DataFrame:
    """Sales files in the manifest, minus those whose exact period the target already holds."""
    files = manifest_files(manifests, SALES)
    if loaded_periods is not None:
        files = files.join(loaded_periods.select(*PERIOD).distinct(), PERIOD, "left_anti")
    return files


def parsed_sales_lines(manifests: DataFrame, layouts: DataFrame, lines: DataFrame,
                       loaded_periods: DataFrame | None = None) -> list[tuple[list, DataFrame]]:
    """Per layout: its fields and the data lines of its files, with header arrays and the period."""
    files = sales_files(manifests, loaded_periods)
    out = []
    for layout in layout_names(files):
        fields = layout_fields(layouts, layout)
        these = (files.filter(F.col("field_reference") == layout).select("path", *PERIOD))
        mine = lines.join(these, lines["file_path"] == these["path"]).drop("path")
        out.append((fields, with_headers(mine)))
    return out


def typed_sales(fields, data: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """Rename and type the data lines of one layout into the sales columns."""
    types = types or SALES_TYPES
    cols = []
    for f in fields:
        if f.source_name is None:
            cols.append(F.col(f.name).cast(types.get(f.name, "string")).alias(f.name))
        else:
            cols.append(_convert(field_by_name(f.source_name), types.get(f.name, "string")).alias(f.name))
    return data.select(*cols)


def load_sales(manifests: DataFrame, layouts: DataFrame, lines: DataFrame,
               loaded_periods: DataFrame | None = None) -> DataFrame:
    """Typed sales rows of every manifest file whose period is not yet loaded."""
    parts = [typed_sales(fields, data) for fields, data in parsed_sales_lines(manifests, layouts, lines, loaded_periods)]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


QUARANTINE_RULES = ["field_count", "sale_id", "sale_date", "amt_sale_price", "coordinates", "out_of_period"]


def broken_rule(fields):
    """The first rule that a data line breaks, else null."""
    by_col = {f.name: f.source_name for f in fields if f.source_name}

    def raw(col):
        return field_by_name(by_col[col])

    sale_date = iso_date(raw("sale_date"))
    return (F.when(F.size("fields") != F.size("header"), F.lit("field_count"))
            .when(raw("sale_id").isNull() | integer_text_to_long(raw("sale_id")).isNull(), F.lit("sale_id"))
            .when(raw("sale_date").isNotNull() & sale_date.isNull(), F.lit("sale_date"))
            .when(raw("amt_sale_price").isNotNull() & decimal_text(raw("amt_sale_price")).isNull(), F.lit("amt_sale_price"))
            .when((raw("longitude").isNotNull() & number_text(raw("longitude")).isNull())
                  | (raw("latitude").isNotNull() & number_text(raw("latitude")).isNull()), F.lit("coordinates"))
            .when((sale_date < F.col("start_date")) | (sale_date > F.col("end_date")), F.lit("out_of_period")))


def quarantine(manifests: DataFrame, layouts: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines breaking a rule, each with the first rule broken and the raw line."""
    parts = [data.select("file_path", "line_no", broken_rule(fields).alias("reason"), "line")
             for fields, data in parsed_sales_lines(manifests, layouts, lines)]
    return reduce(DataFrame.unionByName, parts).filter(F.col("reason").isNotNull())


def valid_sales(manifests: DataFrame, layouts: DataFrame, lines: DataFrame) -> DataFrame:
    """Typed sales of the data lines that break no rule."""
    parts = [typed_sales(fields, data.filter(broken_rule(fields).isNull())) for fields, data in parsed_sales_lines(manifests, layouts, lines)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def by_year_neighborhood(sales: DataFrame) -> DataFrame:
    """Per sale year and neighborhood: counts, total and lower median of the priced sales."""
    dated = sales.filter(F.col("sale_date").isNotNull())
    return (dated.groupBy(F.year("sale_date").alias("sale_year"), "neighborhood")
            .agg(F.count(F.lit(1)).alias("n_sales"),
                 F.count("amt_sale_price").alias("n_priced"),
                 F.sum("amt_sale_price").cast("decimal(24,2)").alias("total_price"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY amt_sale_price)")
                 .cast("decimal(14,2)").alias("median_price")))


def price_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of positive prices per sale year (rank error about n / accuracy)."""
    priced = sales.filter(F.col("sale_date").isNotNull() & (F.col("amt_sale_price") > 0))
    q = F.percentile_approx(F.col("amt_sale_price").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (priced.groupBy(F.year("sale_date").alias("sale_year"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("sale_year", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75")))


def repeat_sales(sales: DataFrame) -> DataFrame:
    """Each repeat sale of a parcel with the previous sale and the price change.

    Sales of one parcel are ordered by date then id. The predecessor of the
    first sale on a date is the last sale of the parcel's previous sale date;
    later sales on the same date follow by id. Windows are partitioned by
    (parcel, date) for the same-day order and by parcel over one row per sale
    date, so no window holds more than one parcel's distinct sale dates.
    """
    base = (sales.filter(F.col("parcel_id").isNotNull() & F.col("sale_date").isNotNull()).distinct()
            .select("parcel_id", "sale_id", "sale_date", "amt_sale_price"))
    same_day = Window.partitionBy("parcel_id", "sale_date").orderBy(F.col("sale_id").asc_nulls_first(),
                                                                     F.col("amt_sale_price").asc_nulls_first())
    ranked = base.withColumn("_prev", F.lag(F.struct("sale_id", "sale_date", "amt_sale_price")).over(same_day))
    last_of_day = (base.groupBy("parcel_id", "sale_date")
                   .agg(F.max(F.struct(F.col("sale_id"), F.col("amt_sale_price"))).alias("_last")))
    by_parcel = Window.partitionBy("parcel_id").orderBy("sale_date")
    prev_day = last_of_day.select(
        F.col("parcel_id").alias("_p"), F.col("sale_date").alias("_d"),
        F.lag(F.struct(F.col("_last.sale_id").alias("sale_id"), F.col("sale_date"),
                       F.col("_last.amt_sale_price").alias("amt_sale_price"))).over(by_parcel).alias("_prev_day"))
    joined = ranked.join(prev_day, (F.col("parcel_id") == F.col("_p")) & (F.col("sale_date") == F.col("_d")))
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day"))
    return (joined.withColumn("_pv", prev).filter(F.col("_pv").isNotNull())
            .select("parcel_id", "sale_id", "sale_date", "amt_sale_price",
                    F.col("_pv.sale_id").alias("previous_sale_id"), F.col("_pv.sale_date").alias("previous_sale_date"),
                    F.col("_pv.amt_sale_price").alias("previous_price"),
                    (F.col("amt_sale_price") - F.col("_pv.amt_sale_price")).cast("decimal(15,2)").alias("price_change"),
                    F.datediff("sale_date", F.col("_pv.sale_date")).alias("days_between")))


def duplicate_rows(sales: DataFrame) -> DataFrame:
    """Groups of sales rows equal in every column (nulls equal) with two or more copies."""
    return (sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2).select("sale_id", "parcel_id", "sale_date", "copies"))


def outside_period(sales: DataFrame) -> DataFrame:
    """Sales dated before or after the period their file covers, with the days outside."""
    d = F.col("sale_date")
    side = F.when(d < F.col("start_date"), F.lit("before")).when(d > F.col("end_date"), F.lit("after"))
    days = F.when(d < F.col("start_date"), F.datediff(F.col("start_date"), d)).otherwise(F.datediff(d, F.col("end_date")))
    return (sales.filter(d.isNotNull()).withColumn("side", side).filter(F.col("side").isNotNull())
            .select("sale_id", "sale_date", "start_date", "end_date", "side", days.alias("days_outside")))


def unlinked_parcels(sales: DataFrame, parcels: DataFrame) -> DataFrame:
    """Sales parcel ids absent from the roll, with the lowest roll id equal up to trailing periods."""
    pairs = sales.filter(F.col("parcel_id").isNotNull()).select("sale_id", "parcel_id").distinct()
    roll = parcels.select(F.col("parcel_id").alias("_rid"))
    missing = pairs.join(roll.distinct(), F.col("parcel_id") == F.col("_rid"), "left_anti")
    stripped = roll.groupBy(F.regexp_replace("_rid", r"\.+$", "").alias("_stem")).agg(F.min("_rid").alias("candidate_parcel_id"))
    return (missing.join(stripped, F.regexp_replace("parcel_id", r"\.+$", "") == F.col("_stem"), "left")
            .select("sale_id", "parcel_id", "candidate_parcel_id"))
