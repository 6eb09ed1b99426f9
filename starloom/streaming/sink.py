"""Shared streaming sink that commits one store version per micro-batch, exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starloom.errors import StarloomError
from starloom.sources.store import Transaction, TableStore


def publish_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that runs ``process_batch`` in one transaction per micro-batch.

    Spark replays the last micro-batch after a crash. The batch ID is committed along with the
    tables, so an already committed batch is detected and not applied again. Spark's checkpoint
    is kept inside the store, because the two are only valid together.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until it is stopped.
    Otherwise it processes all available data and terminates.
    """
    progress_key = f"streams/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.snapshot().progress.get(progress_key, -1)
        if batch_id == last_batch_id:
            # Evaluate the replayed batch anyway, or stateful operators won't save their state.
            batch_df.write.format("noop").mode("append").save()
        elif batch_id == last_batch_id + 1:
            with store.publish() as txn:
                process_batch(txn, batch_df)
                txn.progress[progress_key] = batch_id
        else:
            raise StarloomError(
                f"stream {name!r} is at batch {batch_id} but the store has batch {last_batch_id}"
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.location}/{progress_key}")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )


def create_if_missing(store: TableStore, name: str, schema: StructType) -> None:
    """Create a stream's target table if needed, so it is readable before any rows arrive."""
    if name not in store.snapshot():
        with store.publish() as txn:
            txn.create(name, schema)
