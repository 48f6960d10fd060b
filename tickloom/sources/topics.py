"""Topics of keyed binary messages, backed by a folder, Kafka or a capture of fetched records."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.functions.wire import partition_for
from tickloom.schemas import MESSAGE, MESSAGE_POSITION
from tickloom.sources.storage import Location
from tickloom.sources.tables import AppendTable

NUM_PARTITIONS = 3
TRADE_TOPIC = "spot_trades"


class Topic(Protocol):
    """The topic interface used by the producer and the aggregator."""

    def publish(self, messages: DataFrame, load_id: str | None = None) -> bool:
        """Publish ``message_key`` and ``message_value``, partitioned by key.

        A folder topic preserves ``sequence_no`` order; Kafka preserves it only within each task.
        Bars use event time, so a hot key does not have to be routed through a single task.
        """

    def subscribe(self, latest_for: Location | None = None) -> DataFrame:
        """Stream from the earliest offset, or from the latest if ``latest_for`` is a new checkpoint."""


class FolderTopic:
    """A Parquet-backed topic with exactly-once writes.

    A message's offset is its producer's sequence number, so offsets increase but may have gaps.
    Because that column defines the order, many tasks can read and write a hot partition in parallel.
    """

    def __init__(self, root: Location, name: str, num_partitions: int = NUM_PARTITIONS):
        if not name or num_partitions < 1:
            raise ValueError("a topic needs a name and at least one partition")
        self.log = AppendTable(
            root / name, MESSAGE, partition_by=["partition_id"]
        ).create()
        # An existing topic keeps its partition count; otherwise keys would move between partitions.
        self.partitions = int(
            self.log.location.remember("_partitions", str(num_partitions))
        )

    def publish(self, messages: DataFrame, load_id: str | None = None) -> bool:
        records = messages.withColumns(
            {
                "partition_id": partition_for("message_key", self.partitions),
                "log_offset": F.col("sequence_no"),
                "headers": F.lit(None),
            }
        )
        return self.log.append(records.sortWithinPartitions(*MESSAGE_POSITION), load_id)

    def subscribe(self, latest_for: Location | None = None) -> DataFrame:
        return self.log.read_stream(latest_for)

    def read(self) -> DataFrame:
        return self.log.read()


@dataclass(frozen=True)
class KafkaTopic:
    """An existing Kafka topic. Requires Spark's Kafka connector, which has at-least-once writes."""

    spark: SparkSession
    brokers: str
    name: str

    def __post_init__(self) -> None:
        if not self.brokers or not self.name:
            raise ValueError("a Kafka topic needs brokers and a name")

    def write_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, "topic": self.name}

    def read_options(self, from_latest: bool) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "latest" if from_latest else "earliest",
            "failOnDataLoss": "false",
            # Without this, each of the topic's few partitions would be read by a single task.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }

    def publish(self, messages: DataFrame, load_id: str | None = None) -> bool:
        to_kafka_records(messages).write.format("kafka").options(
            **self.write_options()
        ).save()
        return True

    def subscribe(self, latest_for: Location | None = None) -> DataFrame:
        options = self.read_options(from_latest=latest_for is not None)
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.sortWithinPartitions("sequence_no").select(
        *alias_columns(key="message_key", value="message_value")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        *alias_columns(
            partition_id=F.col("partition").cast("long"),
            log_offset="offset",
            message_key="key",
            message_value="value",
        )
    )


def filter_topic_messages(fetched_records: DataFrame, name: str) -> DataFrame:
    """Filter a batch or stream of fetched records to one topic, keeping refetched duplicates."""
    return fetched_records.filter(F.col("topic") == name).select(
        *MESSAGE_POSITION, "message_key", "message_value"
    )
