"""Typed contracts for loaded tables: coercion and validation.

A contract maps each column to a Spark type. Coercion converts text fields in
one ``select``; a value that does not convert becomes null rather than failing
the job. Validation then reports, per column, how many values are null and
how many non-blank values failed to convert, and a strict load refuses the
data when any did.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.functions.text import digits_to_long, us_date

# Types of the quarterly vacancy panel, in output order; unlisted columns are text.
SNAPSHOT_TYPES = {
    "walk_sequence": "bigint",
    "college_start_suppression_date": "date",
    "college_end_suppression_date": "date",
    "simplify_address_count": "bigint",
    "dpbc_digit": "bigint",
    "dpbc_check_digit": "bigint",
    "update_date": "date",
    "file_release_date": "date",
    "override_file_release_date": "date",
    "county_num": "bigint",
    "state_num": "bigint",
    "address_key": "bigint",
    "address_type": "bigint",
    "start_date": "date",
    "end_date": "date",
}

# Panel columns that loading leaves out: the two seasonal suppression fields.
SNAPSHOT_DROPPED = ("seasonal_start_suppression_date", "seasonal_end_suppression_date")

# Columns that must never be null in the panel: the period stamp.
SNAPSHOT_REQUIRED = ("start_date", "end_date")


def convert(col: Column, type_name: str) -> Column:
    """Convert one stripped text field to its contract type."""
    if type_name == "bigint":
        return digits_to_long(col)
    if type_name == "date":
        return us_date(col)
    return col


def convert_sql(name: str, type_name: str) -> str:
    """SQL converting one stripped text field to its contract type (the same rules as ``convert``)."""
    c = f"`{name}`"
    if type_name == "bigint":
        return f"CASE WHEN {c} RLIKE '^[0-9]+$' THEN try_cast({c} AS BIGINT) END"
    if type_name == "date":
        return (f"CASE WHEN {c} RLIKE '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$' AND substring({c}, 7, 4) <> '0000' "
                f"THEN try_to_date({c}, 'MM/dd/yyyy') END")
    return c


def coerce(text_df: DataFrame, types: dict[str, str], passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Convert the text columns of ``text_df`` to their contract types, keeping column order."""
    exprs = [f"`{c}`" if c in passthrough else f"{convert_sql(c, types.get(c, 'string'))} AS `{c}`"
             for c in text_df.columns]
    return text_df.selectExpr(*exprs)


@dataclass(frozen=True)
class ValidationError(Exception):
    failed: dict

    def __str__(self) -> str:
        return f"values failed to convert: {self.failed}"


def validation_report(text_df: DataFrame, columns: list[str], types: dict[str, str],
                      required: tuple[str, ...] = ()) -> DataFrame:
    """One row per column: ``column_name, null_count, failed_count, required, violations``.

    ``text_df`` holds the stripped text of each column before conversion (typed
    columns such as the period stamp may be present already). Everything is
    counted in a single aggregation pass, then unpivoted.
    """
    aggs = []
    for c in columns:
        t = types.get(c, "string")
        raw = F.col(c)
        converted = convert(raw, t) if t != "string" and dict(text_df.dtypes).get(c) == "string" else raw
        aggs.append(F.count_if(converted.isNull()).alias(f"n__{c}"))
        failed = (raw.isNotNull() & converted.isNull()) if converted is not raw else F.lit(False)
        aggs.append(F.count_if(failed).alias(f"f__{c}"))
    wide = text_df.agg(*aggs)
    stack = ", ".join(f"'{c}', `n__{c}`, `f__{c}`" for c in columns)
    long = wide.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, null_count, failed_count)")
    is_required = F.col("column_name").isin(list(required)) if required else F.lit(False)
    return long.select(
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("failed_count").cast("bigint").alias("failed_count"),
        is_required.alias("required"),
        F.when(is_required, F.col("null_count")).otherwise(F.lit(0)).cast("bigint").alias("violations"),
    )


def require_clean(report: DataFrame) -> None:
    """Strict mode: raise when any column has failed conversions or required nulls."""
    bad = report.filter((F.col("failed_count") > 0) | (F.col("violations") > 0)).collect()
    if bad:
        raise ValidationError({r["column_name"]: (r["failed_count"], r["violations"]) for r in bad})
