"""Data-quality reports on the raw snapshot files and the loaded panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.operators.history import ADDRESS_COLUMNS
from landledger.sources.fixed_width import is_blank_line, without_carriage_return
from landledger.sources.manifest import Field, fixed_width_positions

RECORD_LENGTH = 300
SENTINEL_KEY = 0


def file_profile(manifests_files: DataFrame, lines: DataFrame, fields: list[Field],
                 record_length: int = RECORD_LENGTH) -> DataFrame:
    """Per manifest file: lines, blank and short lines, rows, key problems and vacant rows.

    One pass over the lines computes the per-line facts; a first aggregation
    by (file, key) counts repeated keys, a second by file sums everything up.
    Files with no lines appear with zeros.
    """
    pos = {name: (p, w) for name, p, w in fixed_width_positions(fields)}
    kp, kw = pos["address_key"]
    vp, vw = pos["address_vacancy_indicator"]
    text = without_carriage_return(F.col("line"))
    files = (manifests_files.select("path", "start_date"))
    facts = (lines.join(files, lines["file_path"] == files["path"])
             .select("file_path", text.alias("t"))
             .withColumn("blank", is_blank_line(F.col("t")))
             .withColumn("key_text", F.nullif(F.trim(F.substring("t", kp, kw)), F.lit("")))
             .withColumn("key", F.when(F.col("key_text").rlike("^[0-9]+$"), F.col("key_text").try_cast("bigint")))
             .withColumn("vacant", F.trim(F.substring("t", vp, vw)) == "Y"))
    per_key = facts.groupBy("file_path", "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("blank")).alias("blank_lines"),
        F.count_if(~F.col("blank") & (F.char_length("t") < record_length)).alias("short_lines"),
        F.count_if(~F.col("blank")).alias("rows"),
        F.count_if(~F.col("blank") & F.col("key_text").isNull()).alias("null_key_rows"),
        F.count_if(~F.col("blank") & (F.col("key") == SENTINEL_KEY)).alias("sentinel_key_rows"),
        F.count_if(~F.col("blank") & F.coalesce(F.col("vacant"), F.lit(False))).alias("vacant_rows"))
    keyed_rows = F.when(F.col("key").isNotNull(), F.col("rows")).otherwise(F.lit(0))
    per_file = per_key.groupBy("file_path").agg(
        F.sum("n").alias("lines"), F.sum("blank_lines").alias("blank_lines"), F.sum("short_lines").alias("short_lines"),
        F.sum("rows").alias("rows"), F.sum("null_key_rows").alias("null_key_rows"),
        F.sum("sentinel_key_rows").alias("sentinel_key_rows"),
        F.count_if(F.col("key").isNotNull() & (F.col("rows") > 0)).alias("distinct_keys"),
        F.count_if(keyed_rows >= 2).alias("repeated_keys"),
        F.sum("vacant_rows").alias("vacant_rows"))
    counts = ["lines", "blank_lines", "short_lines", "rows", "null_key_rows", "sentinel_key_rows", "distinct_keys",
              "repeated_keys", "vacant_rows"]
    return (files.join(per_file, files["path"] == per_file["file_path"], "left")
            .select(F.col("path").alias("file_path"), "start_date",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]))


def duplicate_quarter_keys(panel: DataFrame) -> DataFrame:
    """Keys with two or more panel rows in one period: rows, distinct rows and vacancy values.

    Distinct rows are told apart by two 64-bit hashes of all their columns, which take much less memory than the rows.
    Hashes leave out nulls, so the places of the nulls are hashed too.
    """
    keyed = panel.filter(F.col("address_key").isNotNull())
    nulls = F.array(*[F.col(c).isNull() for c in panel.columns])
    hashes = [F.xxhash64(F.lit(seed), nulls, *panel.columns).alias(f"hash{seed}") for seed in (1, 2)]
    rows = keyed.select("address_key", "start_date", "address_vacancy_indicator", *hashes)
    per_row = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("address_key", "start_date")
            .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"),
                 F.max(F.col("address_vacancy_indicator").isNull().cast("int")).alias("_hasnull"),
                 F.count_distinct("address_vacancy_indicator").alias("_nn"))
            .filter(F.col("n_rows") >= 2)
            .select("address_key", "start_date", "n_rows", "n_distinct_rows",
                    (F.col("_nn") + F.col("_hasnull")).cast("bigint").alias("vacancy_values")))


def address_field_conflicts(panel: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per key and address column with two or more distinct values (null is a value): count, least and greatest."""
    columns = ADDRESS_COLUMNS if columns is None else columns
    keyed = panel.filter(F.col("address_key").isNotNull())
    long = keyed.select("address_key", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("kv"))
    distinct = long.select("address_key", "kv.column_name", "kv.value").distinct()
    return (distinct.groupBy("address_key", "column_name")
            .agg(F.count(F.lit(1)).alias("n_values"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))
            .filter(F.col("n_values") >= 2))
