"""Ingest a raw multi-topic byte stream as text records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.wire import decode_text, is_damaged_text
from logtally.sources.connectors import FolderSink, FolderSource
from logtally.sources.records import POSITION_COLUMNS, RECORD_SCHEMA
from logtally.streaming.application import Application
from logtally.streaming.redeliveries import deduplicate_records


class TopicIngest(Application):
    """Deduplicates records, decodes them as UTF-8 and writes them partitioned by topic.

    Invalid bytes become U+FFFD and flag the record as ``damaged``. Spark's file sink logs the
    files of committed batches, so readers of the output folder see each record exactly once.
    """

    job = "topic_ingest"
    input_names = ("wire",)

    def _start_queries(self) -> None:
        if not isinstance(self.output, FolderSink):
            raise ValueError(f"{self.job} writes to a folder")
        key, value = F.col("msg_key"), F.col("msg_value")
        records = self.settings.inputs["wire"].wire_records(self.spark)
        decoded = deduplicate_records(records, *records.columns).withColumns(
            {
                "msg_key": decode_text(key),
                "msg_value": decode_text(value),
                "damaged": is_damaged_text(key) | is_damaged_text(value),
                "topic_folder": F.url_encode("topic"),
            }
        )
        writer = decoded.writeStream.format("parquet").partitionBy("topic_folder")
        self._start("records", writer.option("path", self.output.path))

    def records(self) -> DataFrame:
        """Return all ingested records."""
        reader = self.spark.read.schema(
            f"{RECORD_SCHEMA}, damaged boolean, topic_folder string"
        )
        ingested = reader.parquet(self.output.path)
        return ingested.select(
            "topic", *POSITION_COLUMNS, "msg_ts", "msg_key", "msg_value", "damaged"
        )

    def source(self, topic: str) -> FolderSource:
        """Return an ingested topic as a source for another application."""
        return FolderSource(self.output.path, topic)
