"""Write a stream's micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starhouse.sources.store import Store

BATCH_ID = "batch_id"


def start_stream(
    stream_df: DataFrame,
    output_dir: str,
    schemas: Mapping[str, StructType],
    apply_batch: Callable[[DataFrame, Store], None],
    every: str | None = None,
    cache_batches: bool = True,
) -> StreamingQuery:
    """Start or resume a streaming query that writes each batch to a store with ``apply_batch``.

    The batch id is committed atomically with the batch's changes. If the job stops between that
    commit and Spark's checkpoint commit, Spark replays the batch but it is not applied again.

    ``every`` is a trigger interval such as '1 minute'. Without it, the query processes the
    available data and stops. Disable ``cache_batches`` if each batch is read only once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, output_dir, schemas)
        committed_batch_id = store.notes.get(BATCH_ID, -1)
        if batch_id < committed_batch_id:
            raise RuntimeError(
                f"the checkpoint in {output_dir} is older than the tables beside it"
            )
        if batch_id == committed_batch_id:
            # Spark rebuilds its own state for a replayed batch only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        store.notes[BATCH_ID] = batch_id
        try:
            apply_batch(batch_df.persist() if cache_batches else batch_df, store)
        finally:
            batch_df.unpersist()
        store.compact()
        store.commit()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
