"""Fixed-width text files cut into named fields.

The input is a DataFrame of raw lines (``file_path``, ``line_no``, ``line``):
either a lines table or ``read_lines`` over a folder of text files. Each line
loses one trailing carriage return; lines that are empty or only spaces are
skipped. Fields are cut at cumulative widths counted in characters, stripped
of spaces and tabs at both ends, and an empty field becomes null. A line too
short for a field yields null for it. Everything is one projection, so no data
moves between tasks and Catalyst drops the ``substring`` of any field a query
does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.sources.manifest import Field, fixed_width_positions


def without_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return (a byte test, no regular expression)."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.char_length(line) - 1)).otherwise(line)


def is_blank_line(text: Column) -> Column:
    """True for an empty line or one made only of spaces."""
    return F.btrim(text, F.lit(" ")) == ""


def cut_field_sql(pos: int, width: int, text: str = "line", octets: str = "_octets", ascii_only: str = "_ascii") -> str:
    """SQL for characters ``pos .. pos+width-1`` of the line, stripped of spaces and tabs, '' as null.

    Taking a substring of a string counts characters from the start of the
    line, so cutting many fields costs fields x line length. A line made only
    of ASCII has one byte per character, so its fields are cut from the UTF-8
    bytes at fixed offsets instead; other lines keep the character-counting
    path and their positions stay exact. Fields rarely hold tabs, so the fast
    space-only ``trim`` handles the common case.
    """
    cut = (f"CASE WHEN {ascii_only} THEN CAST(substring({octets}, {pos}, {width}) AS STRING) "
           f"ELSE substring({text}, {pos}, {width}) END")
    return (f"nullif(CASE WHEN contains({cut}, char(9)) THEN btrim({cut}, concat(' ', char(9))) "
            f"ELSE trim({cut}) END, '')")


def cut_fields_sql(fields: list[Field], drop: tuple[str, ...] = ()) -> list[str]:
    """One SQL expression per kept field, aliased to the field's name."""
    return [(f"{cut_field_sql(pos, width)} AS `{name}`" if width is not None else f"CAST(NULL AS STRING) AS `{name}`")
            for name, pos, width in fixed_width_positions(fields) if name not in drop]


def parse_fixed_width(lines: DataFrame, fields: list[Field], drop: tuple[str, ...] = (),
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Cut every non-blank line of ``lines`` into the text fields of one layout.

    ``keep`` names extra input columns (for example the file's period) that are
    carried through unchanged after the fields.
    """
    text = without_carriage_return(F.col("line"))
    prepared = (lines.withColumn("line", text)
                .filter(~is_blank_line(F.col("line")))
                .withColumns({"_octets": F.col("line").cast("binary"),
                              "_ascii": F.octet_length(F.col("line")) == F.length(F.col("line"))}))
    return prepared.selectExpr(*cut_fields_sql(fields, drop), *[f"`{c}`" for c in keep])


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read text files as ``file_path, line_no, line``.

    ``line_no`` is the byte offset-free position Spark assigns within each
    file split, kept only for ordering and lineage. Files in another encoding
    are decoded from bytes so a single non-UTF-8 byte does not shift later
    fields.
    """
    raw = spark.read.format("text").option("wholetext", "false").load(path)
    line = F.col("value") if encoding.upper() in ("UTF-8", "UTF8") else F.decode(F.col("value").cast("binary"), encoding)
    return raw.select(F.col("_metadata.file_path").alias("file_path"),
                      F.monotonically_increasing_id().alias("line_no"),
                      line.alias("line"))
