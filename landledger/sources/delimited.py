"""Comma-separated files held as raw lines, parsed with the file's own header.

Fields follow RFC 4180: a field may be wrapped in double quotes, inside which
commas are literal and a doubled quote stands for one quote. Tokenising is a
single regular-expression pass per line and unquoting is an array
``transform``, both JVM expressions. The first line of each file (lowest
``line_no``) is its header; every data line is joined to its file's header
(one row per file) and each output column is
picked by the header's position of its source name, so files whose columns
come in another order, or carry extra columns, read the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.sources.scratch import stored

# One field after its comma: a quoted run (with doubled quotes inside) or anything up to the next comma.
FIELD_PATTERN = r',("[^"]*(?:""[^"]*)*"|[^,]*)'


def split_csv(line: Column) -> Column:
    """The unquoted fields of one CSV line, as an array of strings ('' for empty fields)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda x: F.when(x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
                                             F.replace(F.substring(x, 2, F.length(x) - 2), F.lit('""'), F.lit('"')))
                       .otherwise(x))


def with_headers(lines: DataFrame) -> DataFrame:
    """Data lines of each file with ``fields`` and the file's ``header`` array.

    The header is the file's first line by ``line_no``; it is found with a
    partial aggregation (one row per file) and joined back. The headers are
    stored first: Spark then knows their size when it plans the join, and
    leaves the data lines where they are unless the headers are too large to broadcast.
    """
    first = lines.groupBy("file_path").agg(F.min_by("line", "line_no").alias("_header_line"),
                                           F.min("line_no").alias("_header_no"))
    headers = stored(first.select(F.col("file_path").alias("_hf"), "_header_no", split_csv(F.col("_header_line")).alias("header")), "headers")
    data = lines.join(headers, lines["file_path"] == headers["_hf"]).filter(F.col("line_no") != F.col("_header_no"))
    return data.drop("_hf", "_header_no").withColumn("fields", split_csv(F.col("line")))


def field_by_name(name: str) -> Column:
    """The data line's field under header ``name``: null when absent or empty."""
    value = F.get(F.col("fields"), F.array_position(F.col("header"), F.lit(name)).cast("int") - 1)
    return F.when(value != "", value)
