"""Column expressions that turn raw text fields into typed values.

All of them stay inside Spark's JVM expressions so whole-stage code
generation covers them; none raises on bad input (ANSI mode is on by
default, so every conversion is guarded and returns null instead).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_AND_TAB = " \t"


def strip_field(col: Column) -> Column:
    """Strip spaces and tabs at both ends; an empty result becomes null.

    Fields rarely hold tabs, so the fast space-only ``trim`` handles the
    common case and the general character-set trim runs only when a tab is
    present.
    """
    stripped = F.when(col.contains("\t"), F.btrim(col, F.lit(SPACE_AND_TAB))).otherwise(F.trim(col))
    return F.nullif(stripped, F.lit(""))


def digits_to_long(col: Column) -> Column:
    """A field made of ASCII digits only, as a long; anything else is null."""
    return F.when(col.rlike("^[0-9]+$"), col.try_cast("bigint"))


def integer_text_to_long(col: Column) -> Column:
    """An optionally signed integer written in decimal, as a long."""
    return F.when(col.rlike("^[+-]?[0-9]+$"), col.try_cast("bigint"))


DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def decimal_text(col: Column, precision: int = 14, scale: int = 2) -> Column:
    """A plain decimal number (no exponent) as ``decimal(precision, scale)``."""
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast(f"decimal({precision},{scale})"))


def number_text(col: Column) -> Column:
    """A plain decimal number (no exponent, no NaN or Infinity) as a double."""
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))


def us_date(col: Column) -> Column:
    """A real calendar date written ``MM/DD/YYYY``; anything else is null."""
    shaped = col.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$") & (F.substring(col, 7, 4) != "0000")
    return F.when(shaped, F.try_to_date(col, "MM/dd/yyyy"))


def iso_date(col: Column) -> Column:
    """A real calendar date written ``YYYY-MM-DD``; anything else is null."""
    shaped = col.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.substring(col, 1, 4) != "0000")
    return F.when(shaped, F.try_to_date(col, "yyyy-MM-dd"))


def canonical_text(col: Column) -> Column:
    """Upper-case, collapse runs of white space to one space and trim; null reads as ''."""
    return F.btrim(F.regexp_replace(F.upper(F.coalesce(col, F.lit(""))), r"\s+", " "), F.lit(" "))
