"""A `foreachBatch` sink that applies each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cartwheel.sources.scratch import materialize, scratch_scope
from cartwheel.sources.store import Draft, Store


def build_store_writer(
    stream: DataFrame,
    store: Store,
    job_name: str,
    apply_batch: Callable[[Draft, DataFrame], None],
    preprocess: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Build a stream writer that calls `apply_batch` to update the store once per micro-batch.

    The batch ID is committed together with the changes, so a batch that Spark replays after a crash
    is skipped. `apply_batch` receives the batch after the optional `preprocess` step, materialized
    so that it can be read repeatedly. A streaming aggregation emits only the groups that changed.

    A stream that has lost its checkpoint restarts its batch IDs, and is rejected.
    """
    last_batch_key = f"{job_name}.last_batch"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_query_id, last_batch_id = store.current().notes.get(
            last_batch_key, (query_id, -1)
        )
        if last_query_id != query_id:
            raise RuntimeError(
                f"{job_name} has written to {store.root} from another checkpoint"
            )
        if batch_id <= last_batch_id:
            # A replayed batch must still be computed so that Spark commits the streaming state.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.change() as draft:
            apply_batch(
                draft,
                materialize(
                    preprocess(batch) if preprocess else batch, job_name, store.spark
                ),
            )
            draft.notes[last_batch_key] = (query_id, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{store.root}/_checkpoints/{job_name}")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
