"""Count what conversations have in common: the trie of their turn sequences.

Conversations that begin with the same turns share a node for every length of
the common beginning. A node is named by a 128-bit hash: the sum over its turns
of a hash of role, text and place. Such sums can be built from parts, so one
endless conversation is spread over tasks like any other rows. Sums over
subtrees, such as the text that caching common beginnings would save, come from
tree contraction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.sources.scratch import stored
from landledger.llm.tree_totals import subtree_totals

HALVES = ("w", "x", "y", "z")
IDS_PER_PIECE = 512


def _name(depth: Column, sums: list[Column]) -> Column:
    """A node's name from its depth and the sums over its turns."""
    return F.struct(F.xxhash64(depth, *sums).alias("p"), F.xxhash64(*reversed(sums), depth).alias("q"))


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """For each turn of a conversation: ``depth`` from 1, the beginning that ends with it (``node``) and that before (``parent``).

    Turns are ordered by ``turn``, null first, and equal ones by a hash of their content. ``last`` marks the final turn and
    ``size`` is the text's length in bytes. Rows are split by ranges of conversation and turn; counts and sums carry over.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.octet_length(text).alias("size"))
    rows = stored(content.repartitionByRange("conv_id", "turn", "a", "b").withColumn("part", F.spark_partition_id()), "turns")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("conv_id", "part").orderBy("turn", "a", "b").rowsBetween(Window.unboundedPreceding, 0)
    counts = rows.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select("conv_id", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy("conv_id")).alias("turns"))
    rows = rows.join(counts, ["conv_id", "part"]).withColumn("depth", F.col("before") + F.count(F.lit(1)).over(within))
    first, second = F.xxhash64("depth", "a", "b"), F.xxhash64("b", "depth", "a")
    own = [F.shiftrightunsigned(first, 32), first.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(second, 32), second.bitwiseAND(0xFFFFFFFF)]
    rows = rows.select("conv_id", "part", "turn", "a", "b", "depth", "turns", "size", *[h.alias(c) for c, h in zip(HALVES, own, strict=True)])
    sums = rows.groupBy("conv_id", "part").agg(*[F.sum(c).alias(c) for c in HALVES])
    sums = sums.select("conv_id", "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in HALVES])
    rows = rows.join(sums, ["conv_id", "part"]).withColumns({f"{c}_sum": F.col(f"{c}_before") + F.sum(c).over(within) for c in HALVES})
    return rows.select("conv_id", "depth", "size", (F.col("depth") == F.col("turns")).alias("last"),
                       _name(F.col("depth"), [F.col(f"{c}_sum") for c in HALVES]).alias("node"),
                       _name(F.col("depth") - 1, [F.col(f"{c}_sum") - F.col(c) for c in HALVES]).alias("parent"))


def _id_digests(members: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of its conversations' ids, ascending and joined by commas.

    Ranges of ids are written out as pieces in parallel. The digest of a node then reads its pieces in order, one at a time.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, p, q = (batch[c].to_numpy() for c in ("conv_id", "p", "q"))
            new = np.flatnonzero(np.concatenate([[True], (p[1:] != p[:-1]) | (q[1:] != q[:-1])])) if len(ids) else np.zeros(0, np.int64)
            cuts = [c for a, b in zip(new, np.append(new[1:], len(ids)), strict=True) for c in range(a, b, IDS_PER_PIECE)]
            listed = [",".join(map(str, ids[a:b])) for a, b in zip(cuts, [*cuts[1:], len(ids)], strict=True)]
            yield pd.DataFrame({"p": p[cuts], "q": q[cuts], "first": ids[cuts], "listed": listed})

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            rows = []
            for p, q, listed in zip(batch["p"], batch["q"], batch["listed"], strict=True):
                if node == (p, q):
                    state.update(("," + listed).encode())
                    continue
                if node is not None:
                    rows.append((*node, state.hexdigest()))
                node, state = (p, q), hashlib.sha256(listed.encode())
            yield pd.DataFrame(rows, columns=["p", "q", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["p", "q", "ends_sha256"])

    rows = members.select("conv_id", "node.p", "node.q")
    listed = rows.repartitionByRange("p", "q", "conv_id").sortWithinPartitions("p", "q", "conv_id").mapInPandas(pieces, "p long, q long, first long, listed string")
    found = listed.repartition("p", "q").sortWithinPartitions("p", "q", "first").mapInPandas(digests, "p long, q long, ends_sha256 string")
    return found.select(F.struct("p", "q").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts count as empty. ``conversations`` lists
    all ids where some have no turns. Ids are whole numbers, not null. A node has ``conv_id`` (the smallest that begins so),
    ``depth`` (its turns), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its
    subtree), ``saved_tokens`` (summed over its subtree, what each text weighs beyond its first conversation, in bytes) and
    ``ends_sha256`` (digest of the ids of conversations that end there). Without conversations there is no node.
    """
    rows = stored(turn_prefixes(turns), "turn-prefixes")
    root = _name(F.lit(0).cast("long"), [F.lit(0).cast("long")] * 4)
    every = rows.select("conv_id") if conversations is None else rows.select("conv_id").union(conversations.select(F.col("conv_id").cast("long")))
    every = stored(every.distinct(), "conversations")
    grouped = rows.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
                                       F.min("parent").alias("parent"), F.min("size").cast("long").alias("size"))
    top = every.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0").select(
        root.alias("node"), "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs", F.lit(None).cast("struct<p: long, q: long>").alias("parent"), F.lit(0).cast("long").alias("size"))
    grouped = stored(grouped.unionByName(top), "prefixes")
    children = grouped.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(grouped.join(children, "node", "left").fillna(0, ["n_children"]), "prefix-nodes")
    totals = subtree_totals(nodes.select(F.col("node").alias("id"), "parent", "n_children", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
                                         ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    ends = rows.filter("last").select("conv_id", "node")
    ends = ends.union(every.join(ends, "conv_id", "left_anti").select("conv_id", root.alias("node")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals.withColumnRenamed("id", "node"), "node").join(_id_digests(ends), "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
