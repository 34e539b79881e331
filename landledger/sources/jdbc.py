"""Relational database tables as a source, read in parallel partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 1,
              fetch_size: int = 10_000, properties: dict | None = None) -> DataFrame:
    """Read ``table`` (a name or a parenthesised query with an alias) from a JDBC ``url``.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries run by separate tasks; ``fetch_size``
    sets the rows fetched per round trip.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned read needs lower and upper bounds")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()
