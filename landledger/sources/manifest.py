"""Manifests and layouts: which files to load, for which period, read how.

A manifest row names one delivered file (``path``), the closed period it
covers (``start_date``, ``end_date``), the dataset it belongs to and the
layout (``field_reference``) its lines follow. A layout is one row per output
column in ``ordinal`` order: a character ``width`` for fixed-width files, or
the CSV header (``source_name``) mapped to the column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



@dataclass(frozen=True)
class Field:
    name: str
    ordinal: int
    width: int | None = None
    source_name: str | None = None


def manifest_files(manifests: DataFrame, dataset: str) -> DataFrame:
    """The manifest rows of one dataset: ``path, start_date, end_date, field_reference``."""
    return (manifests.filter(F.col("dataset") == dataset)
            .select("path", "start_date", "end_date", "field_reference"))


def manifest_periods(manifests: DataFrame, dataset: str) -> DataFrame:
    """Distinct ``(start_date, end_date)`` periods of one dataset."""
    return manifest_files(manifests, dataset).select("start_date", "end_date").distinct()


def layout_names(files: DataFrame) -> list[str]:
    """Distinct layout names used by the given manifest rows, read on the driver."""
    rows = files.select("field_reference").distinct().collect()
    return sorted(r["field_reference"] for r in rows)


def layout_fields(layouts: DataFrame, layout: str) -> list[Field]:
    """The fields of one layout in ordinal order, read on the driver as configuration."""
    rows = (layouts.filter(F.col("layout") == layout)
            .select("ordinal", "width", "source_name", "column_name").distinct().collect())
    fields = sorted((Field(r["column_name"], r["ordinal"], r["width"], r["source_name"]) for r in rows),
                    key=lambda f: f.ordinal)
    if not fields:
        raise ValueError(f"layout {layout!r} has no fields")
    return fields


def fixed_width_positions(fields: list[Field]) -> list[tuple[str, int, int | None]]:
    """``(name, 1-based start, width)`` for each field, from cumulative widths.

    A field whose width is missing takes no characters and reads as null
    (width None); the fields after it keep their cumulative positions.
    """
    out, pos = [], 1
    for f in fields:
        width = None if f.width is None else int(f.width)
        out.append((f.name, pos, width))
        pos += width or 0
    return out
