"""Each row's predecessor in an order within its group, also for groups too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.sources.scratch import stored


def with_previous(rows: DataFrame, group: str, order: list[str], values: list[str]) -> DataFrame:
    """``rows`` with ``previous``, a struct of the ``values`` of the row before it in its group; null for the first.

    Rows are split by ranges of group and order. Within a range a window finds the predecessor; the last row of each
    range is carried over to the group's next one. Nulls come first. ``group`` must not be null.
    """
    parts = stored(rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()), "ordered-rows")
    value = F.struct(*values)
    last = parts.groupBy(group, "part").agg(F.max_by(value, F.struct(*order)).alias("last"))
    carried = last.select(group, "part", F.lag("last").over(Window.partitionBy(group).orderBy("part")).alias("carried"))
    near = F.lag(value).over(Window.partitionBy(group, "part").orderBy(*order))
    return parts.join(carried, [group, "part"]).withColumn("previous", F.coalesce(near, "carried")).drop("part", "carried")


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``number``, their place in the group's order from 1, and ``group_size``.

    Ranges are numbered on their own and moved up by the sizes of those before, so no task holds a whole large group.
    Nulls come first. ``group`` must not be null.
    """
    parts = stored(rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()), "numbered-rows")
    sizes = parts.groupBy(group, "part").agg(F.count(F.lit(1)).alias("size"))
    upto = Window.partitionBy(group).orderBy("part")
    offsets = sizes.select(group, "part", (F.sum("size").over(upto) - F.col("size")).alias("offset"),
                           F.sum("size").over(Window.partitionBy(group)).alias("group_size"))
    near = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order))
    return parts.join(offsets, [group, "part"]).withColumn("number", near + F.col("offset")).drop("part", "offset")
