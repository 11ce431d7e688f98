"""Run a streaming query to the end of its available input, then stop.

``availableNow`` processes everything present when the query starts, in one
or more micro-batches, and ends; progress (source offsets, processed files,
state) lives in the checkpoint, so a second run resumes where the first
stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_available_now(stream: DataFrame, checkpoint: str, *, foreach_batch: Callable | None = None,
                      sink_path: str | None = None, output_mode: str = "append",
                      fmt: str = "parquet", query_name: str | None = None) -> None:
    """Process all available input once, into ``sink_path`` or ``foreach_batch``."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).option("path", sink_path)
    query: StreamingQuery = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception():
        raise RuntimeError(str(query.exception()))
