"""Run streaming queries with the ``availableNow`` trigger, writing each micro-batch to tables.

Spark retries incomplete micro-batches, so each one gets a write ID that is stable across retries
and lets tables apply it idempotently. Spark's built-in file sink is avoided because its metadata
log would hide all rows that batch jobs write to the same table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tripmill.sources.tables import Table
from tripmill.sources.workspace import cached

BatchWriter = Callable[[DataFrame, str], None]


def run_available_now(
    stream_df: DataFrame,
    checkpoint: str,
    write_batch: BatchWriter,
    mode: str = "append",
) -> None:
    """Process all available data with ``write_batch(batch_df, write_id)``, then stop."""

    def write_with_id(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint never reuses a write ID.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"{query_id}-{batch_id}")

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(write_with_id)
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    checkpoint: str,
    table: Table,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Upsert a streaming aggregate into ``table``, applying ``transform`` first if given."""

    def upsert_batch(updates_df: DataFrame, _write_id: str) -> None:
        # Cache the batch: the upsert reads it repeatedly, but state should be updated only once.
        with cached(updates_df):
            table.upsert(transform(updates_df) if transform else updates_df, keys)

    run_available_now(aggregate_df, checkpoint, upsert_batch, mode="update")
