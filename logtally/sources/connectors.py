"""Streaming sources and sinks with a common interface for folders and Kafka brokers."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from logtally.functions.wire import decode_text
from logtally.operators.keyed import latest_by_key
from logtally.operators.scan import running_count, scan
from logtally.operators.sizing import chunk_rows
from logtally.sources.batch_folder import OWNER, STREAM_OPTIONS, BatchFolder
from logtally.sources.files import get_max_name, make_folder
from logtally.sources.records import POSITION_COLUMNS, RECORD_SCHEMA, WIRE_SCHEMA
from logtally.sources.store import VERSION_COLUMN

_RECORD_COLUMNS = (
    "msg_key",
    "msg_value",
    "topic",
    "partition_no",
    "log_offset",
    "msg_ts",
)
_STORED_COLUMN_NAMES = {name: f"source_{name}" for name in ("topic", *POSITION_COLUMNS)}
_PARTITION, _NUMBER = "_partition", "_number"


@dataclass(frozen=True)
class OutputLog:
    """An output's name and DDL schema: ``msg_key``, ``msg_value`` and any additional columns.

    If a batch can contain multiple updates per key, `order` lists the columns to sort them by.
    Set `is_numbered` if `order` is one column of consecutive numbers, to skip row numbering.
    """

    name: str
    schema: str
    order: Sequence[str] = ()
    is_numbered: bool = False

    @cached_property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return StructType.fromDDL(self.schema).names


@dataclass(frozen=True)
class FolderSource:
    """A file source that reads the records under a folder, starting from the earliest file.

    `topic` filters a multi-topic folder to one topic. `options` are passed to Spark's file
    source; ``maxBytesPerTrigger`` limits batch size on a backlog. A corrupt file fails the
    stream; use `json_lines.import_topic` to quarantine malformed lines first.
    """

    path: str
    topic: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def records(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame with string keys and values."""
        return self._load(spark.readStream, RECORD_SCHEMA)

    def wire_records(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame with binary keys and values."""
        return self._load(spark.readStream, WIRE_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available records as a batch DataFrame."""
        return self._load(spark.read, RECORD_SCHEMA)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, schema: str
    ) -> DataFrame:
        options = STREAM_OPTIONS | {"mode": "FAILFAST", **self.options}
        records = reader.load(self.path, self.format, schema, **options)
        if self.topic is not None:
            records = records.filter(F.col("topic") == self.topic)
        return records.select(*_RECORD_COLUMNS)


@dataclass(frozen=True)
class BrokerSource:
    """A Kafka source that reads from the earliest offset. Requires Spark's Kafka connector."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)
    format: ClassVar[str] = "kafka"

    def records(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame with string keys and values."""
        decoded_columns = {
            name: decode_text(F.col(name)) for name in ("msg_key", "msg_value")
        }
        return self.wire_records(spark).withColumns(decoded_columns)

    def wire_records(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame with binary keys and values."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.isolation.level": "read_committed",
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            **self.options,
        }
        stream = spark.readStream.format(self.format).options(**options).load()
        columns = ("key", "value", "topic", "partition", "offset", "timestamp")
        return stream.select(*columns).toDF(*_RECORD_COLUMNS)


@dataclass(frozen=True)
class FolderSink:
    """A sink that writes logs as topics under a folder, with atomic, exactly-once batch commits.

    Topics have the six record columns, so any job can read them with a `FolderSource`. Records are
    hashed by key into `partitions`, with increasing offsets per partition. A log's own position
    columns, such as the input record's partition and offset, are stored as ``source_<name>``.
    """

    path: str
    partitions: int = 24

    def of_application(self, app_id: str, generation: str) -> "FolderSink":
        """Return a copy of this sink scoped to one generation of an application."""
        return replace(self, path=f"{self.path}/{app_id}/{generation}")

    def is_in_use(self, spark: SparkSession) -> bool:
        """Return whether the folder is non-empty, meaning batch ids may already be in use."""
        return get_max_name(spark, self.path) is not None

    def prepare(self, spark: SparkSession, log: OutputLog) -> None:
        """Create an empty topic so that consumers can start before the first batch."""
        make_folder(spark, self.source(log).path)

    def source(self, log: OutputLog) -> FolderSource:
        """Return a source for reading `log` from a downstream application."""
        return FolderSource(f"{self.path}/{log.name}")

    def publish(
        self, log: OutputLog, records: DataFrame, batch_id: int, writer: str = OWNER
    ) -> bool:
        """Append a writer's batch. If already committed, return False without evaluating it."""
        batches = self._batches(records.sparkSession, log)
        if batches.has(batch_id, writer):
            return False
        last_batch = batches.last()
        base_offset = (
            last_batch.end
            if last_batch
            else self._end_of_loose_files(batches.spark, log)
        )
        with _assign_partition_offsets(log, records, self.partitions) as (
            numbered,
            n_offsets,
        ):
            output_df = numbered.withColumnsRenamed(_STORED_COLUMN_NAMES).withColumns(
                {
                    "topic": F.lit(log.name),
                    "partition_no": F.col(_PARTITION),
                    "log_offset": F.col(_NUMBER).cast("bigint") + base_offset,
                    "msg_ts": (
                        F.col("msg_ts")
                        if "msg_ts" in log.columns
                        else F.current_timestamp()
                    ),
                }
            )
            attempt_path = batches.write_attempt(
                output_df.drop(_PARTITION, _NUMBER), batch_id
            )
        self._commit(
            batches, attempt_path, last_batch, batch_id, writer, base_offset + n_offsets
        )
        return True

    def load(self, log: OutputLog, records: DataFrame) -> None:
        """Seed a new topic from an archived log, preserving its partitions and offsets."""
        batches = self._batches(records.sparkSession, log)
        attempt_path = batches.write_attempt(records.select(*_RECORD_COLUMNS), 0)
        self._commit(
            batches, attempt_path, None, 0, "archive", _get_end_offset(records)
        )

    def read(self, spark: SparkSession, log: OutputLog) -> DataFrame:
        """Read all published records in the log's schema, with the batch id in `VERSION_COLUMN`."""
        schema = StructType()
        for column in StructType.fromDDL(log.schema):
            schema.add(
                _STORED_COLUMN_NAMES.get(column.name, column.name), column.dataType
            )
        return (
            self._batches(spark, log)
            .read(schema.toDDL())
            .toDF(*log.columns, VERSION_COLUMN)
        )

    def read_last(self, spark: SparkSession, log: OutputLog) -> DataFrame:
        """Return the latest published record for each key."""
        return latest_by_key(
            self.read(spark, log), ["msg_key"], [VERSION_COLUMN, *log.order]
        )

    def _batches(self, spark: SparkSession, log: OutputLog) -> BatchFolder:
        return BatchFolder(spark, self.source(log).path)

    def _commit(self, batches: BatchFolder, *args) -> None:
        batches.commit(*args)

    def _end_of_loose_files(self, spark: SparkSession, log: OutputLog) -> int:
        """Return the next offset for a folder whose existing records were not written by a sink."""
        source = self.source(log)
        return (
            _get_end_offset(source.read(spark))
            if get_max_name(spark, source.path)
            else 0
        )


@dataclass(frozen=True)
class BrokerSink:
    """A sink that writes output logs to Kafka topics. Requires Spark's Kafka connector.

    A log is written to ``topics[log.name]``, defaulting to ``<application id>.<log name>``. Columns
    other than key and value are sent as headers. Delivery is at-least-once: records from the
    last batch may be resent after a failure.
    """

    servers: str
    topics: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)
    prefix: str = ""
    format: ClassVar[str] = "kafka"

    def of_application(self, app_id: str, generation: str) -> "BrokerSink":
        """Return a copy with the application's default topic prefix, unchanged across resets."""
        return replace(self, prefix=f"{self.prefix}{app_id}.")

    def is_in_use(self, spark: SparkSession) -> bool:
        """Always return False, since Kafka does not track batch ids."""
        return False

    def prepare(self, spark: SparkSession, log: OutputLog) -> None:
        """No-op: Kafka topics are created by the broker or its administrators."""

    def publish(
        self, log: OutputLog, records: DataFrame, batch_id: int, writer: str = OWNER
    ) -> bool:
        """Send a batch. Always return True, since Kafka cannot detect a replayed batch."""
        if log.order:
            # Each key maps to one Kafka partition, which only guarantees order per producer.
            records = records.repartition("msg_key").sortWithinPartitions(*log.order)
        headers = [
            F.struct(F.lit(name), F.col(name).cast("string").cast("binary"))
            for name in log.columns
            if name not in ("msg_key", "msg_value")
        ]
        messages = records.select(
            F.col("msg_key").cast("binary").alias("key"),
            F.col("msg_value").cast("binary").alias("value"),
            F.array(*headers)
            .cast("array<struct<key: string, value: binary>>")
            .alias("headers"),
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            "topic": self.topics.get(log.name, self.prefix + log.name),
            **self.options,
        }
        messages.write.format(self.format).options(**options).mode("append").save()
        return True


Source = FolderSource | BrokerSource
Sink = FolderSink | BrokerSink


@contextmanager
def _assign_partition_offsets(
    log: OutputLog, records: DataFrame, partitions: int
) -> Iterator[tuple]:
    """Yield records with a partition and relative offset, and the exclusive offset upper bound."""
    df = records.select(
        *log.columns, F.pmod(F.hash("msg_key"), partitions).alias(_PARTITION)
    )
    if log.is_numbered:
        (seq_col,) = map(F.col, log.order)
        min_seq, max_seq = (
            n or 0 for n in df.agg(F.min(seq_col), F.max(seq_col)).first()
        )
        yield df.withColumn(_NUMBER, seq_col - min_seq), max_seq - min_seq + 1
        return
    order = [*log.order, "msg_key"]
    try:
        row_count = df.persist().count()
        if row_count <= chunk_rows(df.sparkSession):
            window = Window.partitionBy(_PARTITION).orderBy(*order)
            numbered = df.withColumn(_NUMBER, F.row_number().over(window))
        else:
            numbered = scan(
                df, [_PARTITION], order, identity=order, **{_NUMBER: running_count()}
            )
        yield numbered.withColumn(_NUMBER, F.col(_NUMBER) - 1), row_count
    finally:
        df.unpersist()


def _get_end_offset(records: DataFrame) -> int:
    return records.agg(F.max("log_offset") + 1).first()[0] or 0
