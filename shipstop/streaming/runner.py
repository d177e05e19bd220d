"""Utilities for running streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shipstop.session import apply_defaults
from shipstop.storage import scratch_space

# State has one entry per order or page, so use RocksDB to keep it on disk and off the executor heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def process_available_batches(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
) -> None:
    """Process all rows that are new or updated since the last checkpoint in micro-batches.

    Staging data materialized during a batch is deleted when the batch ends.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_space(batch.sparkSession):
            batch_handler(batch, batch_id)

    apply_defaults(stream.sparkSession, STATE_DEFAULTS)
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
