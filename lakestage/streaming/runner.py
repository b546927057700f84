"""Run a streaming query until all available input has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_location: str,
    on_batch: Callable[[DataFrame], object],
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch since the last checkpoint to `on_batch`, which must be idempotent."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        on_batch(batch_df)

    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
