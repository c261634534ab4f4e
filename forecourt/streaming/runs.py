"""Helpers for running `availableNow` streams and maintaining incremental aggregates in a versioned table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from forecourt.session import materialize
from forecourt.sources.folders import Folder
from forecourt.sources.stored import VersionedTable


def process_available_batches(
    stream: DataFrame,
    checkpoint: Folder,
    handle_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process all currently available micro-batches with `handle_batch`, then stop.

    After a failure, the last batch is replayed with the same rows and ID, so the handler must be idempotent.
    """
    writer = stream.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint.path
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def aggregate_incrementally(
    stream: DataFrame,
    table: VersionedTable,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge each micro-batch's aggregates into `table`, rewriting only the affected partitions.

    Late rows are always included, so no watermark applies, and a streaming aggregation would keep
    an unbounded second copy of the table in its state store. Instead, the table itself is the state.
    The last batch ID is committed atomically with the aggregates, so replaying a batch is a no-op.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.notes().get("batch")
        if last_batch_id is None:
            table.replace(aggregate_batch(batch_df), notes={"batch": batch_id})
        elif last_batch_id < batch_id:
            totals_df = materialize(aggregate_batch(batch_df))
            periods = table.layout.periods_in(totals_df)
            table.replace(
                combine(table.read(periods).unionByName(totals_df)),
                periods,
                notes={"batch": batch_id},
            )

    process_available_batches(stream, table.folder / "_checkpoint", merge_batch)
    if not table.exists():
        table.replace(aggregate_batch(table.spark.createDataFrame([], stream.schema)))
