"""Micro-batch execution of Structured Streaming queries."""

from collections.abc import Callable
from posixpath import join

from pyspark.sql import DataFrame

from matinee.session import unless_set
from matinee.sources.scratch import scratch_scope

# Ratings can arrive arbitrarily late, so state is unbounded. Store it on disk instead of the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    stream_df: DataFrame,
    output_dir: str,
    batch_handler: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> None:
    """Call `batch_handler` with each micro-batch and its ID, resuming from the checkpoint in `output_dir`.

    Returns once all input available at startup has been processed. If `trigger_interval` is set
    (e.g. '1 minute'), the query keeps polling for new input at that interval instead.

    For stateful streams, `batch_handler` must `materialize` the batch first: computing the batch
    updates the state, so it must be computed exactly once.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            batch_handler(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with unless_set(spark, ROCKSDB_STATE_SETTINGS):
        query = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode("update")
            .option("checkpointLocation", join(output_dir, "checkpoint"))
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
