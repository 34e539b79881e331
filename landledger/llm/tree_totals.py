"""Sum values over every subtree of a forest by parallel tree contraction.

Each round takes away all leaves (rake) and a third of the links in chains of
only children (compress), so even a single long chain is gone after a number
of rounds that grows with the logarithm of its length. What is taken away
hands its sum to the node above. A leaf's sum is final at that point. A chain
node lacks what lies below it, and gets that when the rounds are undone from
last to first: its total is its own sum and the total of its only child.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.sources.scratch import Scratch


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``id`` and the sum of each of ``values`` (long, not null) over the node and all below it.

    ``tree`` has ``id`` (unique), ``parent`` (null at a root) and ``n_children``. Every parent must be in the table.
    """
    scratch = Scratch(tree.sparkSession)
    active = scratch.store(tree.select("id", "parent", "n_children", *values), "tree")
    finished, chains, number = [], [], 0

    def order(node: str) -> Column:
        return F.xxhash64(F.lit(number), node)

    while not active.isEmpty():
        above = active.select(F.col("id").alias("parent"), F.col("parent").alias("upper"), F.col("n_children").alias("siblings"),
                              *[F.col(v).alias(f"upper_{v}") for v in values])
        only = (F.col("siblings") == 1) & F.col("upper").isNotNull() & (F.col("n_children") > 0)
        first = (order("parent") < order("id")) & (order("parent") < order("upper"))  # no two neighbours of a chain go at once
        marked = scratch.store(active.join(above, "parent", "left").withColumn("skips", F.coalesce(only & first, F.lit(False))), "marked-tree")
        leaves, skipping = marked.filter("n_children = 0"), marked.filter("skips")
        finished.append(leaves.select("id", *values))
        chains.append(skipping.select(F.col("parent").alias("id"), F.col("id").alias("child"), *[F.col(f"upper_{v}").alias(v) for v in values]))
        none = [F.lit(0).cast("long").alias(v) for v in values]
        changes = (leaves.filter("parent IS NOT NULL").select(F.col("parent").alias("id"), *values, F.lit(1).alias("fewer"), F.lit(False).alias("gone"))
                   .unionByName(skipping.select(F.col("upper").alias("id"), *[F.col(f"upper_{v}").alias(v) for v in values], F.lit(0).alias("fewer"), F.lit(False).alias("gone")))
                   .unionByName(skipping.select(F.col("parent").alias("id"), *none, F.lit(0).alias("fewer"), F.lit(True).alias("gone")))
                   .groupBy("id").agg(*[F.sum(v).alias(f"more_{v}") for v in values], F.sum("fewer").alias("fewer"), F.max("gone").alias("gone")))
        left = (marked.filter("n_children > 0").join(changes, "id", "left").filter("gone IS NULL OR NOT gone")
                .select("id", F.when(F.col("skips"), F.col("upper")).otherwise(F.col("parent")).alias("parent"),
                        (F.col("n_children") - F.coalesce("fewer", F.lit(0))).alias("n_children"),
                        *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values]))
        following = scratch.store(left, "tree")
        scratch.remove(active)
        active, number = following, number + 1

    totals = [finished.pop()] if finished else [tree.select("id", *values).limit(0)]
    for raked, chain in zip(reversed(finished), reversed(chains[:-1]), strict=True):
        if not chain.isEmpty():
            below = reduce(DataFrame.union, totals).select(F.col("id").alias("child"), *[F.col(v).alias(f"below_{v}") for v in values])
            totals.append(scratch.store(chain.join(below, "child").select("id", *[(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values]), "chain-totals"))
        totals.append(raked)
    return reduce(DataFrame.union, totals)
