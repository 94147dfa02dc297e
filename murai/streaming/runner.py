"""Running a stream with foreachBatch writes that are safe to replay."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

REAL_TIME_TRIGGER = "2 seconds"


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, name: str | None = None, processing_time: str = REAL_TIME_TRIGGER):
    """Start ``stream`` with ``handle(batch, batch_id)`` per micro-batch.

    With ``available_now`` it processes everything there is and stops, which
    is how a backlog is caught up; otherwise it runs every
    ``processing_time``. Progress is kept in ``checkpoint``, so a restart
    resumes after the last finished batch.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
