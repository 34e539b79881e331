"""Exactly-once micro-batch merges into published tables.

Each streaming job reads lines with Structured Streaming and, in
``foreachBatch``, merges the batch into state tables kept in a
``TableStore``. Every commit records the batch id it applied; a batch replayed
after a restart (Spark replays the same files for the same id) is skipped for
every table that already holds it, so nothing is lost or counted twice. The
stream's own checkpoint (under the shared checkpoint folder) records which
files each batch read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from landledger.sources.store import TableStore

BATCH = "batch_id"


def applied(store: TableStore, table: str, batch_id: int) -> bool:
    """Whether ``table`` already holds the result of ``batch_id``."""
    return store.meta(table).get(BATCH, -1) >= batch_id


def run_to_completion(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                      name: str) -> None:
    """Run ``handler`` over every micro-batch of ``stream`` until all available input is consumed."""
    query = (stream.writeStream.queryName(name).option("checkpointLocation", checkpoint)
             .foreachBatch(handler).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
