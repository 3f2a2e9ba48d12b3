"""Append decoded or featurized messages to a table with exactly-once semantics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pulsemill.operators.messages import (
    MessageLayout,
    decode_messages,
    featurize_messages,
)
from pulsemill.sources.tables import table_path
from pulsemill.streaming.runner import start_stream


@dataclass(frozen=True)
class MessageTable:
    """A stream and the state directory it appends to. Malformed messages are kept and flagged by ``is_valid``."""

    rows: DataFrame
    folder: str

    @classmethod
    def decoded(
        cls, messages: DataFrame, layout: MessageLayout, state_dir: str
    ) -> MessageTable:
        """Create a table of the typed fields decoded from a message stream."""
        return cls(decode_messages(messages, layout).drop("msg_value"), state_dir)

    @classmethod
    def featurized(
        cls, messages: DataFrame, layout: MessageLayout, state_dir: str
    ) -> MessageTable:
        """Create a table of the features and labels extracted from a message stream."""
        return cls(featurize_messages(messages, layout).drop("msg_value"), state_dir)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start appending. The file sink's metadata log hides partial output from failed micro-batches."""
        writer = self.rows.writeStream.format("parquet").option(
            "path", table_path(self.folder, "messages")
        )
        return start_stream(writer, self.folder, interval)

    def read(self) -> DataFrame:
        """Return the rows appended so far."""
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(
            table_path(self.folder, "messages")
        )
