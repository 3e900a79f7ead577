"""Tests for the broker source and sink, using a fake with the Spark Kafka connector's schema."""

import pickle

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from logtally.jobs.word_counter import WordChangelog
from logtally.sources.connectors import BrokerSink, BrokerSource
from logtally.streaming.application import Settings
from tests.support import START


@pytest.fixture
def sent_messages(spark, tmp_path, monkeypatch):
    """Serve one record on the ``lines`` topic and return a function that lists sent messages."""

    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return self.readBetweenOffsets(start, None), {"next": 1}

        def readBetweenOffsets(self, start, end):
            return iter(
                [(None, "Öl öl".encode(), "lines", 3, 2**40, START)][start["next"] :]
            )

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, topic):
            self.topic = topic

        def write(self, rows):
            if messages := [
                (self.topic, r.key, r.value, dict(r.headers)) for r in rows
            ]:
                (tmp_path / "sent").write_bytes(pickle.dumps(messages))
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            metadata_schema = (
                "topic string, partition int, offset bigint, timestamp timestamp"
            )
            return f"key binary, value binary, {metadata_schema}"

        def simpleStreamReader(self, schema):
            assert self.options["subscribe"] == "lines"
            assert self.options["startingOffsets"] == "earliest"
            return FakeKafkaReader()

        def writer(self, schema, overwrite):
            assert self.options["kafka.bootstrap.servers"] == "broker.invalid:9092"
            return FakeKafkaWriter(self.options["topic"])

    spark.dataSource.register(FakeKafkaDataSource)
    for connector in (BrokerSource, BrokerSink):
        monkeypatch.setattr(connector, "format", FakeKafkaDataSource.name())
    return lambda: pickle.loads((tmp_path / "sent").read_bytes())


def test_application_reads_and_writes_broker_topics(spark, sent_messages, tmp_path):
    inputs = {"lines": BrokerSource("broker.invalid:9092", "lines")}
    sink = BrokerSink("broker.invalid:9092")
    state_dir = str(tmp_path / "state")
    WordChangelog(spark, Settings("words", inputs, sink, state_dir, partitions=2)).run()

    headers = {"partition_no": b"3", "log_offset": b"%d" % 2**40}
    assert sent_messages() == [
        (
            "words.word_steps",
            "öl".encode(),
            (1).to_bytes(8),
            headers | {"word_pos": b"0"},
        ),
        (
            "words.word_steps",
            "öl".encode(),
            (2).to_bytes(8),
            headers | {"word_pos": b"1"},
        ),
    ]
