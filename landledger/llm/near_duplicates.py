"""Link documents whose sets of five-word shingles overlap by a given share.

Documents of equal sets form one class. In an order with rare shingles first,
two similar sets share a shingle among their first few (their prefixes), so
only classes that meet there are compared. Classes of equal size and prefix
form one group and stand in the index once; group pairs are filtered by size
and place, then expanded to their members. A bitmap of each set bounds how much
two members can share; pairs that it leaves open are verified on the texts.

Near copies of one text all meet in the same shingles. To keep their number
of pairs low, each is first compared with the member that has the fewest rare
shingles of its own. Only members that are still apart are paired after
that, which loses no link between components.

Rarity comes from a fixed-size table of counts over all documents: each
shingle adds to one of ``COUNTERS`` places. Shared places blur the order, not
the result, as any order used for all documents is right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.operators.components import connected_components
from landledger.sources.scratch import Scratch
from landledger.llm.text_arrays import shingle_sets

COUNTERS = 1 << 20
CHUNKS = 64
#: Steps of rarity for each doubling of a count.
LEVELS = 8
PARTNERS = 200
#: Shingles found in more documents than this are looked up by several tasks.
SHARED_BY_MANY = 100_000
#: Places of the bitmap that stands for a list of ids: so many for each id, and so many at most (32 MB).
PLACES_PER_ID, MOST_PLACES = 16, 1 << 28


def _count_shingles(texts: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall on each counter."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for found in shingle_sets(batch["text"].tolist()):
                np.add.at(total, (found % np.uint64(COUNTERS)).astype(np.int64), 1)
        yield pd.DataFrame({"chunk": range(CHUNKS), "counts": [c.tobytes() for c in np.split(total, CHUNKS)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"], batch["counts"], strict=True):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(counts, dtype=np.int64)
        yield pd.DataFrame({"chunk": list(total), "counts": [c.tobytes() for c in total.values()]})

    schema = "chunk int, counts binary"
    rows = texts.select("text").mapInPandas(count, schema).repartition("chunk").mapInPandas(add, schema).collect()
    out = np.zeros((CHUNKS, COUNTERS // CHUNKS), dtype=np.int64)
    for row in rows:
        out[row["chunk"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return out.ravel()


def _bitmap(shingles: np.ndarray) -> bytes:
    """For each place that shingles fall on, whether their number is odd. There are one to two places for each shingle, and at least 64."""
    places = max(64, 1 << (len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles % np.uint64(places)).astype(np.int64), minlength=places) & 1, bitorder="little").tobytes()


def _most_shared(n: int, bitmap: bytes, m: int, other: bytes) -> int:
    """An upper bound of the shingles that two sets of sizes ``n`` and ``m`` share: each place that differs takes one that they do not."""
    long, short = sorted((np.frombuffer(bitmap, np.uint64), np.frombuffer(other, np.uint64)), key=len, reverse=True)
    folded = np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)
    return (n + m - int(np.bitwise_count(folded ^ short).sum())) // 2


def _prefixes(texts: DataFrame, percent: int) -> DataFrame:
    """Each document's set size, two hashes that name its set, its bitmap, and its rarest shingles in order."""
    counts = _count_shingles(texts)
    level = np.minimum(LEVELS * np.log2(counts + 1.0), 500).astype(np.uint16)
    shared = texts.sparkSession.sparkContext.broadcast(level)  # 2 MB at every input size

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        levels = shared.value
        for batch in batches:
            rows = []
            for doc_id, found in zip(batch["id"], shingle_sets(batch["text"].tolist()), strict=True):
                n = len(found)
                ordered = np.sort(levels[(found % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64) << np.uint64(54) | found >> np.uint64(10))
                prefix = ordered[:n - -(-n * percent // 100) + 1].view(np.int64)
                names = (found.sum(dtype=np.uint64), np.bitwise_xor.reduce(found, initial=np.uint64(0)))
                rows.append((doc_id, n, *(int(x.astype(np.int64)) for x in names), _bitmap(found), prefix))
            yield pd.DataFrame(rows, columns=["id", "n", "s1", "s2", "bitmap", "prefix"])

    return texts.mapInPandas(describe, "id long, n long, s1 long, s2 long, bitmap binary, prefix array<long>")


def _enough(shared: Column, n1: Column, n2: Column, percent: int) -> Column:
    """Whether sets of sizes ``n1`` and ``n2`` with ``shared`` common shingles are similar."""
    return 100 * shared >= percent * (n1 + n2 - shared)


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``-``b`` whose bitmaps do not rule out that their sets are similar."""
    def possible(n: pd.Series, bitmap: pd.Series, m: pd.Series, other: pd.Series) -> pd.Series:
        most = pd.Series([_most_shared(*pair) for pair in zip(n, bitmap, m, other, strict=True)], dtype="int64")
        return 100 * most >= percent * (n + m - most)

    first = sets.select(F.col("id").alias("a"), "n", "bitmap")
    second = sets.select(F.col("id").alias("b"), F.col("n").alias("m"), F.col("bitmap").alias("other"))
    judged = F.pandas_udf(possible, "boolean")("n", "bitmap", "m", "other")
    return pairs.join(first, "a").join(second, "b").filter(judged).select("a", "b").distinct()


def _about_these(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose ids are in ``wanted``, and a few others.

    Each wanted id marks a place of a bitmap that every task gets. So rows that nobody asked for are dropped where they are
    read, also when the list of ids is too long to be sent around.
    """
    places = min(1 << (PLACES_PER_ID * wanted.count()).bit_length(), MOST_PLACES)
    place = 1 + F.pmod(F.xxhash64("id"), F.lit(places))
    marks = (wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    at = F.bitmap_bit_position(place)
    eight = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(marks), (F.bitmap_bucket_number(place) == F.col("bucket")) & (F.getbit(eight, (at % 8).cast("int")) == 1), "left_semi")


def _verified(scratch: Scratch, pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``-``b`` of documents whose shingle sets are similar.

    All partners of a document ``a`` travel to where its text is, so each pair moves one text. A document with very many
    partners is sent to several tasks, one for every ``PARTNERS`` of them.
    """
    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = np.zeros(0, dtype=np.uint64)
        for batch in batches:
            found = []
            for a, b, shingles in zip(batch["a"], batch["id"], shingle_sets(batch["text"].tolist()), strict=True):
                if a == b:
                    own = shingles
                    continue
                common = len(np.intersect1d(own, shingles, assume_unique=True))
                if 100 * common >= percent * (len(own) + len(shingles) - common):
                    found.append((a, b))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    pairs = scratch.store(_possible(pairs, sets, percent), "candidate-pairs")
    tasks = pairs.groupBy("a").agg((1 + F.count(F.lit(1)) / PARTNERS).cast("long").alias("tasks"))
    placed = pairs.join(tasks, "a").select("a", F.expr("pmod(xxhash64(b), tasks)").alias("task"), F.col("b").alias("id"))
    wanted = scratch.store(placed.union(placed.select("a", "task", F.col("a").alias("id")).distinct()), "candidate-places")
    together = _about_these(texts, wanted).join(wanted, "id").repartition("a", "task").sortWithinPartitions("a", "task", F.col("id") != F.col("a"))
    links = scratch.store(together.select("a", "id", "text").mapInPandas(similar, "a long, b long"), "links")
    scratch.remove(pairs, wanted)
    return links


def link_near_duplicates(docs: DataFrame, percent: int = 75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Documents are linked when their sets share at least ``percent`` percent of their union. Texts that are null or
    have no words link with nothing. Repeated rows are linked like copies. Ids must not be null.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    scratch = Scratch(docs.sparkSession)
    described = scratch.store(_prefixes(texts, percent).withColumn("p", F.xxhash64("n", "prefix")), "shingle-prefixes")
    name = ["n", "s1", "s2"]
    sets = scratch.store(described.drop("prefix"), "shingle-sets")
    classes = scratch.store(sets.filter("n > 0").groupBy(*name).agg(F.min("id").alias("class"), F.min("p").alias("p")), "shingle-classes")
    members = classes.select("class", "n", "p")
    groups = described.filter("n > 0").groupBy("n", "p").agg(F.min("id").alias("g"), F.min_by("prefix", "id").alias("prefix"))
    # Most of the shuffled bytes of a run are these rows, so what follows from other columns is worked out after the shuffle.
    every = groups.select("g", F.posexplode("prefix").alias("i", "token"), "n").select("g", "token", (F.shiftleft("n", 32) + F.col("i")).alias("place"))
    documents = F.pow(F.lit(2.0), F.shiftrightunsigned("token", 54) / LEVELS)  # about how many hold this shingle
    tasks = (1 + documents / SHARED_BY_MANY).cast("int")
    task = F.pmod(F.xxhash64("g"), tasks)
    every = every.repartition("token", task).select("g", "token", F.shiftright("place", 32).alias("n"), F.col("place").bitwiseAND(0xFFFFFFFF).cast("int").alias("i"), tasks.alias("tasks"), task.alias("task"))
    same = Window.partitionBy("token", "task")
    index = every.select("g", "n", "i", "token", "tasks", F.count(F.lit(1)).over(same).alias("k"), F.min(F.struct("i", "n", "g")).over(same).alias("hub"))
    index = scratch.store(index.filter("k > 1 OR tasks > 1").drop("k"), "shared-shingles")
    scratch.remove(described)
    heads = index.filter("tasks > 1 AND g = hub.g").drop("hub")
    heads = heads.join(heads.groupBy("token").agg(F.min(F.struct("i", "n", "g")).alias("hub")), "token")

    def fits(i: Column, n: Column, j: Column, m: Column) -> Column:  # when this shingle is the first that both share
        return _enough(F.least(n - i, m - j), n, m, percent)

    stars = (index.select("g", "n", "i", "hub").union(heads.select("g", "n", "i", "hub")).filter("g <> hub.g").filter(fits(F.col("i"), F.col("n"), F.col("hub.i"), F.col("hub.n")))
             .select(F.col("hub.g").alias("a"), F.col("g").alias("b")))
    grouped = members.join(members.groupBy("n", "p").agg(F.min("class").alias("g")), ["n", "p"])
    inside = grouped.filter("g <> class").select(F.col("g").alias("a"), F.col("class").alias("b"))
    links = _verified(scratch, stars.union(inside).distinct(), sets, texts, percent)

    found = connected_components(links)
    grouped = scratch.store(grouped.join(found.withColumnRenamed("node", "class"), "class", "left")
                     .select("g", "class", F.coalesce("component", "class").alias("c")), "grouped-classes")
    of_group = grouped.groupBy("g").agg(F.min("c").alias("c"), (F.min("c") < F.max("c")).alias("mixed"))
    placed = index.drop("hub", "tasks").join(of_group, "g")
    apart = (placed.groupBy("token", "c").agg(F.count(F.lit(1)).alias("k"), F.max("mixed").alias("mixed")).groupBy("token")
             .agg(F.max_by("c", "k").alias("main"), F.count(F.lit(1)).alias("cs"), F.max("mixed").alias("any_mixed")).filter("cs > 1 OR any_mixed"))
    placed = scratch.store(placed.join(apart.select("token", "main"), "token"), "open-shingles")
    x, y = placed.filter("c <> main OR mixed").alias("x"), placed.alias("y")
    pairs = (x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.g") != F.col("y.g")) & ((F.col("x.c") != F.col("y.c")) | F.col("x.mixed") | F.col("y.mixed"))
                    & fits(F.col("x.i"), F.col("x.n"), F.col("y.i"), F.col("y.n")))
             .select(F.least("x.g", "y.g").alias("g"), F.greatest("x.g", "y.g").alias("h")))
    pairs = pairs.union(of_group.filter("mixed").select("g", F.col("g").alias("h"))).distinct()
    second = grouped.select(F.col("g").alias("h"), F.col("class").alias("b"), F.col("c").alias("d"))
    pairs = pairs.join(grouped, "g").join(second, "h").filter("c <> d").select(F.least("class", "b").alias("a"), F.greatest("class", "b").alias("b")).distinct()
    found = connected_components(links.union(_verified(scratch, pairs, sets, texts, percent)))
    scratch.remove(index, grouped, placed, links)

    named = classes.select(*name, "class").join(found.withColumnRenamed("node", "class"), "class", "left")
    return (sets.select("id", *name).join(named, name, "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "class", "id").alias("component_id")))
