"""Where jobs keep intermediate and published tables: the cluster's shared checkpoint folder.

The folder comes from the session: its checkpoint folder, else one below the
SQL warehouse. A cluster keeps both on storage that all machines share.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; where none is set, one below its SQL warehouse."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir()
    return d


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run, under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
