"""Find benchmark passages in training documents with a prefix-filtered join.

An item is looked for in windows of ten consecutive words (a shorter item as
a whole). A window is a list of three-word shingles, and a document can hold
it only if it holds all of them, so looking for the window's rarest shingle
is enough to find every place where it may lie. Position and length rule out
places where it would not fit, and each place left is verified shingle by
shingle. Shingles are compared by 64-bit hashes that include their width.

One pass over the documents keeps just the shingles that occur in the
benchmark, with their places; everything after works on those. All of it is
made of DataFrame operations.

Words are runs of ASCII letters and digits and of all non-ASCII characters,
with A-Z lower-cased. Null texts have no words. Repeated document rows are
reported each; repeated item rows count once, and items without an id do not
count.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.sources.scratch import stored

WINDOW = 10
SHINGLE = 3


def _words(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _hash(start: Column, width: int) -> Column:
    """One hash for the shingle that starts at a place of the word hashes ``w``."""
    return F.xxhash64(F.lit(width), *[F.get("w", start + k) for k in range(width)])


def _shingle_hashes(width: int) -> Column:
    """For each word of ``w``, the hash of the shingle that starts there."""
    return F.transform("w", lambda _word, i: _hash(i, width))


def item_windows(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Distinct (item, window) pairs; ``window`` holds the words."""
    words = items.select(F.col(id_column).cast("string").alias("item"), _words(F.col(text_column)).alias("w")).filter("item IS NOT NULL AND size(w) > 0")
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - (WINDOW - 1), F.lit(1))))
    return words.select("item", "w", starts.alias("s")).select("item", F.slice("w", F.col("s"), F.lit(WINDOW)).alias("window")).distinct()


def _window_shingles(windows: DataFrame) -> DataFrame:
    """Each distinct window's shingles (as hashes) with their places in it."""
    found = None
    for width in range(1, SHINGLE + 1):  # shingles have SHINGLE words, or all words of a shorter window
        some = (windows.filter(F.least(F.size("window"), F.lit(SHINGLE)) == width).select("window").distinct()
                .withColumn("w", F.transform("window", lambda word: F.xxhash64(word))))
        places = F.explode(F.sequence(F.lit(0), F.size("window") - width))
        part = some.select("window", "w", F.lit(width).alias("width"), places.alias("place")).withColumn("shingle", _hash(F.col("place"), width)).drop("w")
        found = part if found is None else found.union(part)
    return found


def _shingle_places(docs: DataFrame, shingles: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Where the documents hold any of the shingles; and, at place -1, one row for each document.

    The shingles' table is read back from storage, so that Spark knows its size and broadcasts it only when small.
    """
    widths = sorted(r[0] for r in shingles.select("width").distinct().collect()) or [SHINGLE]  # at most SHINGLE values
    marker = docs.sparkSession.range(1).select(F.lit(0).cast("long").alias("shingle"))
    wanted = stored(shingles.select("shingle").union(marker).distinct(), "benchmark-shingles")
    text = docs.select(F.col(id_column).alias("doc"), F.xxhash64(id_column, text_column).alias("key"), F.transform(_words(F.col(text_column)), lambda word: F.xxhash64(word)).alias("w"))
    found = None
    for width in widths:
        hashes = _shingle_hashes(width)
        first = int(found is None)
        hashed = text.select("doc", "key", F.size("w").alias("n_words"), (F.concat(F.array(F.lit(0).cast("long")), hashes) if first else hashes).alias("hashes"))
        # the outer form: else Spark filters on the array's size first, working out the words again for each element
        part = (hashed.select("doc", "key", "n_words", F.posexplode_outer("hashes").alias("place", "shingle")).join(wanted, "shingle")
                .select("doc", "key", "n_words", (F.col("place") - first).alias("place"), "shingle"))
        found = part if found is None else found.union(part)
    return found


def find_benchmark_passages(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document: ``n_words``, ``n_hit`` (words inside an occurrence of a window), ``n_items`` (items
    with such a window), ``items_sha256`` (of their comma-joined ids, sorted as strings) and ``contaminated``."""
    windows = stored(item_windows(items, item_column, item_text_column), "benchmark-windows")
    shingles = stored(_window_shingles(windows), "window-shingles")
    places = stored(_shingle_places(docs, shingles, id_column, text_column), "shingle-places")
    held = places.filter("place >= 0").select("key", "n_words", "place", "shingle").distinct()

    counts = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    rarest = (shingles.join(counts, "shingle").groupBy("window")
              .agg(F.count(F.lit(1)).alias("known"), F.min(F.struct("n", "place", "shingle")).alias("r"))
              .filter(F.col("known") == F.size("window") - F.least(F.size("window"), F.lit(SHINGLE)) + 1)
              .select("window", F.col("r.place").alias("at"), F.col("r.shingle").alias("shingle")))
    start = F.col("place") - F.col("at")
    candidates = (held.join(rarest, "shingle").select("key", "n_words", start.alias("start"), "window")
                  .filter((F.col("start") >= 0) & (F.col("start") + F.size("window") <= F.col("n_words"))))

    n_shingles = F.size("window") - F.least(F.size("window"), F.lit(SHINGLE)) + 1
    needed = (candidates.join(shingles.withColumnRenamed("place", "nth").withColumnRenamed("shingle", "wanted").drop("width"), "window")
              .select("key", "start", "window", (F.col("start") + F.col("nth")).alias("place"), F.col("wanted").alias("shingle")))
    verified = stored(needed.join(held.drop("n_words"), ["key", "place", "shingle"]).groupBy("key", "start", "window").agg(F.count(F.lit(1)).alias("n"))
                      .filter(F.col("n") == n_shingles).drop("n"), "benchmark-passages")

    end = F.col("start") + F.size("window")
    before = Window.partitionBy("key").orderBy("start", F.size("window")).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max(end).over(before), F.lit(0))
    hit = (verified.select("key", F.greatest(F.lit(0), end - F.greatest(F.col("start"), reached)).alias("new"))
           .groupBy("key").agg(F.sum("new").alias("n_hit")))
    named = (verified.select("key", "window").distinct().join(windows, "window").select("key", "item").distinct()
             .groupBy("key").agg(F.count(F.lit(1)).alias("n_items"), F.concat_ws(",", F.sort_array(F.collect_list("item"))).alias("items")))
    return (places.filter("place = -1").join(hit, "key", "left").join(named, "key", "left")
            .select(F.col("doc").alias(id_column), F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("n_items", F.lit(0)).alias("n_items"), F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated")))
