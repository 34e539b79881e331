"""The quarterly vacancy panel: every manifest-listed snapshot file, typed.

One row per non-blank line of every ``vacancy`` file in the manifest, cut by
the file's layout, with the two seasonal suppression fields dropped, the
file's period added and every column converted to the snapshot contract.
Files with different layouts are parsed separately and stacked by name.

Plan: the lines are joined to the (small, size-checked, broadcast) manifest
on the file path, then projected; there is no shuffle. Downstream operators
read only the columns they need and Catalyst prunes the rest of the cutting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from landledger.operators.contracts import SNAPSHOT_DROPPED, SNAPSHOT_REQUIRED, SNAPSHOT_TYPES, coerce, convert_sql, validation_report
from landledger.sources.fixed_width import parse_fixed_width
from landledger.sources.manifest import layout_fields, layout_names, manifest_files

VACANCY = "vacancy"
LINEAGE = ("file_path", "line_no")


def snapshot_text(manifests: DataFrame, layouts: DataFrame, lines: DataFrame, dataset: str = VACANCY,
                  drop: tuple[str, ...] = SNAPSHOT_DROPPED, lineage: bool = False,
                  skip_periods: DataFrame | None = None) -> DataFrame:
    """The panel's stripped text fields plus ``start_date, end_date`` (and lineage if asked).

    ``skip_periods`` (``start_date, end_date``) leaves out files whose exact
    period is listed there, for incremental loads.
    """
    files = manifest_files(manifests, dataset)
    layout_list = layout_names(files)  # of all files, so that a panel without new files still has its columns
    if skip_periods is not None:
        files = files.join(skip_periods.select("start_date", "end_date").distinct(), ["start_date", "end_date"],
                           "left_anti")
    keep = ("start_date", "end_date") + (LINEAGE if lineage else ())
    parts = []
    for layout in layout_list:
        fields = layout_fields(layouts, layout)
        these = (files.filter(F.col("field_reference") == layout)
                                     .select("path", "start_date", "end_date"))
        joined = lines.join(these, lines["file_path"] == these["path"]).drop("path")
        parts.append(parse_fixed_width(joined, fields, drop=drop, keep=keep))
    if not parts:
        raise ValueError(f"the manifest lists no {dataset!r} files")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def snapshot_panel(manifests: DataFrame, layouts: DataFrame, lines: DataFrame, dataset: str = VACANCY,
                   types: dict[str, str] | None = None, lineage: bool = False,
                   skip_periods: DataFrame | None = None) -> DataFrame:
    """The typed panel (46 columns for the standard layout)."""
    text = snapshot_text(manifests, layouts, lines, dataset, lineage=lineage, skip_periods=skip_periods)
    passthrough = ("start_date", "end_date") + (LINEAGE if lineage else ())
    return coerce(text, types or SNAPSHOT_TYPES, passthrough=passthrough)


def checked_panel(manifests: DataFrame, layouts: DataFrame, lines: DataFrame) -> tuple[DataFrame, Observation]:
    """The typed panel, and how many values of each converted column fail to convert.

    The counts are there once the panel has been written, so the lines are parsed once for both.
    """
    text, failures = snapshot_text(manifests, layouts, lines), Observation()
    types = {c: SNAPSHOT_TYPES[c] for c, t in text.dtypes if t == "string" and c in SNAPSHOT_TYPES}
    both = text.selectExpr("*", *[f"{convert_sql(c, t)} AS `typed_{c}`" for c, t in types.items()])
    failed = [F.count_if(F.col(c).isNotNull() & F.col(f"typed_{c}").isNull()).alias(c) for c in types]
    return both.observe(failures, *failed).select(*[F.col(f"typed_{c}").alias(c) if c in types else c for c in text.columns]), failures


def snapshot_validation(manifests: DataFrame, layouts: DataFrame, lines: DataFrame, dataset: str = VACANCY,
                        types: dict[str, str] | None = None) -> DataFrame:
    """Per-column null and failed-conversion counts of the panel load."""
    text = snapshot_text(manifests, layouts, lines, dataset)
    return validation_report(text, text.columns, types or SNAPSHOT_TYPES, required=SNAPSHOT_REQUIRED)
