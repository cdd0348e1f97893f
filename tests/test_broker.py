"""Test the Kafka adapter against a fake connector with the real connector's schema and options."""

import pickle
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.models import EPOCH
from weirline.operators.calls import make_python_call
from weirline.sources.topics import KafkaTopics
from weirline.streaming.routing import BrokerRoutingJob


class FakeKafkaReader(SimpleDataSourceStreamReader):
    def initialOffset(self):
        return {"next": 7}

    def read(self, start):
        return self.readBetweenOffsets(start, None), {"next": 9}

    def readBetweenOffsets(self, start, end):
        records = [
            (b"k", b"41", "in", 2, 7, EPOCH, 0, [("trace", b"\xff")]),
            (None, b"caf\xe9", "in", 2, 8, EPOCH, 0, None),
        ]
        return iter(records[start["next"] - 7 :])


class FakeKafkaWriter(DataSourceWriter):
    def __init__(self, path):
        self.path = path

    def write(self, iterator):
        message = WriterCommitMessage()
        message.rows = [row.asDict(recursive=True) for row in iterator]
        return message

    def commit(self, messages):
        Path(self.path).write_bytes(
            pickle.dumps([row for message in messages for row in message.rows])
        )


class FakeKafkaDataSource(DataSource):
    @classmethod
    def name(cls):
        return "stand_in_broker"

    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
            "timestampType int, headers array<struct<key: string, value: binary>>"
        )

    def simpleStreamReader(self, schema):
        option_values = [
            self.options[name]
            for name in ("kafka.bootstrap.servers", "subscribe", "startingOffsets")
        ]
        assert (
            option_values == ["broker.invalid:9092", "in", "latest"]
            and self.options["includeHeaders"] == "true"
        )
        return FakeKafkaReader()

    def writer(self, schema, overwrite):
        return FakeKafkaWriter(self.options["sent"])


def test_routing_between_kafka_topics_propagates_keys_values_and_headers(
    spark, folder, tmp_path
):
    spark.dataSource.register(FakeKafkaDataSource)
    topics = KafkaTopics(spark, "broker.invalid:9092", {"sent": str(tmp_path / "sent")})
    topics.connector = FakeKafkaDataSource.name()

    def increment(key, value):
        if not value.isdigit():
            raise ValueError("no number")
        return str(int(value) + 1)

    job = BrokerRoutingJob(folder, topics, make_python_call(increment, [ValueError]))
    job.follow([topics.subscribe(["in"], "router")], every_ms=100)
    assert sorted(
        pickle.loads((tmp_path / "sent").read_bytes()), key=lambda row: row["topic"]
    ) == [
        {
            "topic": "myErrorTopic",
            "key": None,
            "value": "caf\ufffd".encode(),
            "headers": [{"key": "exception cause", "value": b"no number"}],
        },
        {
            "topic": "success",
            "key": b"k",
            "value": b"42",
            "headers": [{"key": "trace", "value": b"\xff"}],
        },
    ]
