"""Clean a folder's documents and pack them into training sequences, stage by stage.

Each stage reads what the one before it kept. All but the last return the
columns of ``documents``. Ids may be null or repeated: no stage tells rows
apart by them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm import decontamination, near_duplicates, packing, private_data, quality
from landledger.llm.queries import tokenizer_file
from landledger.sources.scratch import stored
from landledger.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return quality.judge_quality(rows, id_column="row").filter("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id.

    Rows get keys of their own, which are stored first, as a second run of the same plan could number them otherwise.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-documents")
    groups = near_duplicates.link_near_duplicates(rows.select("key", "row.text"), id_column="key").select("key", "component_id")
    ids = rows.select("key", F.col("row.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key"))["key"]
    kept = groups.join(ids, "key").groupBy("component_id").agg(first.alias("key"))
    # Fewer documents go than stay. As their list is stored, Spark knows its size and need not shuffle texts to match a short one.
    copies = stored(groups.join(kept, "key", "left_anti").select("key"), "copies")
    return rows.join(copies, "key", "left_anti").select("row.*")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark. Whether a document has some depends on its text alone, so texts name the rows."""
    rows = docs.select(F.struct("*").alias("row"), F.sha2("text", 256).alias("digest"), "text")
    found = decontamination.find_benchmark_passages(rows.select("digest", "text"), read_table(spark, folder, "benchmark"), id_column="digest")
    return rows.join(found.filter("contaminated").select("digest").distinct(), "digest", "left_anti").select("row.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return private_data.hide_private_data(docs, private_data.learn_field(docs)).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces in sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json").decode())


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_texts),
    ("private_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
