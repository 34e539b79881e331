"""Intermediate tables in the folder that the driver and all executors share.

The folder comes from the session: ``spark.checkpoint.dir``, else the SQL
warehouse. A stored table cuts the lineage and outlives lost executors. Once
it is written nothing reads the shuffles behind it, so Spark deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path below the shared folder that no other run uses."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and return it as read back."""
    return Scratch(df.sparkSession).store(df, purpose)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Stored tables of one run, which removes them when later steps no longer read them."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.tables: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame, purpose: str) -> DataFrame:
        """Write ``df`` once and return it as read back."""
        path = scratch_path(self.spark, purpose)
        before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        back = self.spark.read.schema(df.schema).parquet(path)
        self.tables.append((back, path))
        return back

    def remove(self, *tables: DataFrame) -> None:
        """Delete tables that this object stored. What reads them must have run before."""
        for table in tables:
            for entry in [e for e in self.tables if e[0] is table]:
                path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(entry[1])
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                self.tables.remove(entry)
