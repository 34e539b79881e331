"""The operators applied to the tables of a data folder, with production settings.

Each function takes the session and the folder and returns one row per
document, page or piece. Tokenizer files are read on the Spark driver from
the folder in ``TOKENIZER_DIR`` and travel to the tasks as bytes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm import byte_pairs, decontamination, language, near_duplicates, packing, private_data, quality, token_counts, toxicity, web_archive
from landledger.sources.scratch import scratch_path
from landledger.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _share(remainder: int, of: int):
    """Whether a document belongs to the held-out share, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == remainder, F.lit(False))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to compressed web archives and list the records read back."""
    path = scratch_path(spark, "web-archives")
    web_archive.write_archives(read_table(spark, folder, "pages"), path)
    return web_archive.read_archives(spark, path).drop("payload", "url", "record_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the quality rules."""
    return quality.judge_quality(read_table(spark, folder, "documents"))


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the certain spans, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = private_data.find_private_data(docs, private_data.learn_field(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("certain", 256).alias("base_sha256"), "spans")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, from profiles of three quarters of the labelled documents."""
    docs = read_table(spark, folder, "documents")
    profiles = language.learn_profiles(docs.filter(~_share(2, 4)))
    return language.identify_language(docs, profiles).select("doc_id", _share(2, 4).alias("held_out"), "lang_pred", "score", "accepted")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned from four fifths of the labelled documents."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.learn_toxicity(docs, read_table(spark, folder, "labels").filter(~_share(0, 5)))
    return toxicity.score_toxicity(docs, model).select("doc_id", _share(0, 5).alias("held_out"), "score", "predicted")


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate documents."""
    return near_duplicates.link_near_duplicates(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json").decode())


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which exceed 4096."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontamination.find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every text encoded into tokens and decoded again, as digests."""
    return byte_pairs.digest_round_trip(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json").decode())
