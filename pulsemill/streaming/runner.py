"""Start streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start_stream(
    writer: DataStreamWriter, state_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``state_dir``.

    With a trigger ``interval`` such as ``"1 second"``, the query runs until stopped. Without one, it
    processes all available data, respecting the source's rate limit per micro-batch, and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
