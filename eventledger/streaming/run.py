"""Running a streaming query until the source is drained (for backfills, tests and scheduled runs)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def drain(stream: DataFrame, for_each_batch: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append") -> None:
    """Process everything the source offers now, in its micro-batches, then stop.

    Offsets are checkpointed under ``checkpoint`` after each batch, so calling ``drain`` again after a
    failure resumes with the first unfinished batch.
    """
    q = (
        stream.writeStream.foreachBatch(for_each_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .start()
    )
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
