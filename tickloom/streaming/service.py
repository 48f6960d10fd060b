"""End-to-end service that publishes frames to a topic and aggregates them into the bar table."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from threading import Event
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.swing import THRESHOLD_PCT
from tickloom.functions.times import MINUTE
from tickloom.operators.messages import resolve_messages
from tickloom.schemas import ASSET, FETCHED_MESSAGE, MESSAGE_POSITION, REJECTED_FRAME
from tickloom.sources.bar_tables import (
    NAMESPACE,
    TABLE,
    BarTable,
    CassandraBarTable,
    create_bar_table,
)
from tickloom.sources.datasets import MAX_BATCH_BYTES, stream_files
from tickloom.sources.frames import read_frames
from tickloom.sources.metadata import SharedMetadata, read_asset_csv
from tickloom.sources.registry import (
    get_latest_schema,
    read_registry,
    get_schema_history,
)
from tickloom.sources.storage import Location, generate_unique_name
from tickloom.sources.tables import AppendTable
from tickloom.sources.topics import (
    NUM_PARTITIONS,
    TRADE_TOPIC,
    FolderTopic,
    KafkaTopic,
    Topic,
    filter_topic_messages,
)
from tickloom.streaming.bars import WATERMARK_DELAY, build_bar_job
from tickloom.streaming.job import POLL_SECONDS, CheckpointHistory, StreamJob
from tickloom.streaming.producer import producer_job
from tickloom.streaming.progress import BatchLog, BatchProgressMonitor

METADATA_FOLDER = "metadata"
TABLES_FOLDER = "tables"


@dataclass(frozen=True)
class ServiceConfig:
    """Storage and bar aggregation settings for the service.

    All output is written under ``home``, except the topic when ``kafka_brokers`` is set and the
    bar table when ``cassandra_catalog`` is set.
    """

    home: str
    topic: str = TRADE_TOPIC
    partitions: int = NUM_PARTITIONS
    namespace: str = NAMESPACE
    table: str = TABLE
    lateness: timedelta | None = WATERMARK_DELAY
    threshold: float = THRESHOLD_PCT
    batch_interval: timedelta = timedelta(seconds=10)
    batch_bytes: int = MAX_BATCH_BYTES
    kafka_brokers: str | None = None
    cassandra_catalog: str | None = None


@dataclass(frozen=True)
class ServiceInputs:
    """Input locations for a run: the schema registry table, landed frames and asset metadata.

    Without ``frames``, no producer runs and the aggregator consumes externally produced messages,
    either from the service's topic or from the Parquet directory ``captured``. ``assets`` is read
    as CSV unless it ends in ``.parquet``. If it is omitted, the published metadata is unchanged.
    """

    registry: str
    frames: str | None = None
    assets: str | None = None
    frame_format: str = "parquet"
    captured: str | None = None

    def __post_init__(self) -> None:
        if self.frames and self.captured:
            raise ValueError(
                "a captured topic is only read, so frames cannot be published to it"
            )


class BarService:
    """Runs the producer and aggregator streams, creating the topic and bar table if needed.

    Use it as a context manager to ensure that both streams are stopped.
    """

    def __init__(self, spark: SparkSession, settings: ServiceConfig):
        self._spark = spark
        self.settings = settings
        self.home = Location(spark, settings.home)
        self.table = self._open_table()
        self.metadata = SharedMetadata(self.home / METADATA_FOLDER)
        self.quarantine = AppendTable(
            self.home / "rejected_frames", REJECTED_FRAME
        ).create()
        self._producer_runs = CheckpointHistory(self.home / "checkpoints" / "producer")
        self._aggregator_runs = CheckpointHistory(
            self.home / "checkpoints" / "aggregator"
        )
        self._launches = self.home / "launches"

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    @cached_property
    def topic(self) -> Topic:
        settings = self.settings
        if settings.kafka_brokers:
            return KafkaTopic(self._spark, settings.kafka_brokers, settings.topic)
        return FolderTopic(self.home / "topics", settings.topic, settings.partitions)

    def start(
        self, inputs: ServiceInputs, should_stop: Callable[[], bool] = lambda: False
    ) -> list[StreamingQuery]:
        """Start the producer (if there are frames), then the aggregator, from their checkpoints.

        All landed frames are published first so that the aggregator reads them in one batch and
        none is treated as late because of file order. If a stop is requested during that step,
        no further queries are started.
        """
        *producers, aggregator = self._jobs(inputs)
        for producer in producers:
            producer.drain(should_stop)
        if should_stop():
            return []
        return [
            job.start(self.settings.batch_interval) for job in (*producers, aggregator)
        ]

    def catch_up(self, inputs: ServiceInputs) -> None:
        """Aggregate all available input into bars, then stop."""
        *_, aggregator_query = [job.drain() for job in self._jobs(inputs)]
        self._record_late_drops(BatchProgressMonitor(aggregator_query))

    def serve(self, inputs: ServiceInputs, stop_event: Event | None = None) -> None:
        """Run until interrupted, a stream fails, or any application calls :meth:`stop_everywhere`."""
        stop_event = stop_event or Event()
        launch_dir = self._launches / generate_unique_name()
        launch_dir.make_folder()

        def should_stop() -> bool:
            return stop_event.is_set() or (launch_dir / "stop").exists()

        try:
            if not (queries := self.start(inputs, should_stop)):
                return
            monitor = BatchProgressMonitor(queries[-1])
            while not (stop_event.wait(POLL_SECONDS) or should_stop()):
                self._record_late_drops(monitor)
                if terminated := [query for query in queries if not query.isActive]:
                    terminated[0].awaitTermination()
                    break
        finally:
            self.stop()
            (launch_dir / "stopped").make_folder()

    def stop(self) -> None:
        """Stop the service's streams in this Spark session."""
        self._producer_runs.stop()
        self._aggregator_runs.stop()

    def stop_everywhere(self, timeout: timedelta = MINUTE) -> None:
        """Stop the service in every application sharing this ``home``, and wait for shutdown.

        A killed application never acknowledges the request. This raises ``TimeoutError``, but only
        on the first call.
        """
        self.stop()
        launch_dirs = [self._launches / name for name in self._launches.names()]
        running = [launch_dir for launch_dir in launch_dirs if not launch_dir.names()]
        for launch_dir in running:
            (launch_dir / "stop").make_folder()
        deadline = time.monotonic() + timeout.total_seconds()
        while pending := [
            launch_dir
            for launch_dir in running
            if not (launch_dir / "stopped").exists()
        ]:
            if time.monotonic() >= deadline:
                raise TimeoutError(
                    f"no answer from {pending}; if they are dead, ask again"
                )
            time.sleep(POLL_SECONDS)

    def forget_progress(self, skip_backlog: bool = False) -> None:
        """Reset the aggregator to start with empty state from the earliest or latest offset.

        With ``skip_backlog``, any open bar is overwritten by one built only from later trades.
        """
        self.stop_everywhere()
        checkpoint = self._aggregator_runs.restart()
        checkpoint.remember("starts_at", "latest" if skip_backlog else "earliest")

    def reset(self, skip_backlog: bool = False) -> None:
        """Stop, reset the aggregator, and truncate the bar table for the next run to repopulate."""
        self.forget_progress(skip_backlog)
        self.table.truncate()

    def producer(self, frames: DataFrame, registry_uri: str) -> StreamJob:
        """Build the job that publishes a stream of frames using the topic's latest schema."""
        schema = get_latest_schema(
            read_registry(self._spark, registry_uri), self.settings.topic
        )
        checkpoint = self._producer_runs.current()
        return producer_job(frames, self.topic, schema, self.quarantine, checkpoint)

    def aggregator(
        self, inputs: ServiceInputs, table: BarTable | None = None
    ) -> StreamJob:
        """Build the bar aggregation job, decoding each message with its own schema version."""
        spark, settings = self._spark, self.settings
        schema_history = get_schema_history(
            read_registry(spark, inputs.registry), settings.topic
        )
        if inputs.assets:
            self.metadata.publish(self._read_assets(inputs.assets))

        checkpoint = self._aggregator_runs.current()
        skip_backlog = checkpoint.remember("starts_at", "earliest") == "latest"
        if not inputs.captured:
            messages = self.topic.subscribe(checkpoint if skip_backlog else None)
            dedup_keys = []
        elif skip_backlog:
            raise ValueError("a captured topic can only be read from its start")
        else:
            reader = spark.readStream.format("parquet").schema(FETCHED_MESSAGE)
            captured = stream_files(reader, inputs.captured, batch_bytes=None)
            messages = filter_topic_messages(captured, settings.topic)
            dedup_keys = MESSAGE_POSITION
        return build_bar_job(
            resolve_messages(messages, schema_history, dedup_keys),
            self.metadata.read(),
            table or self.table,
            checkpoint,
            settings.lateness,
            settings.threshold,
            dedup_keys,
        )

    def _jobs(self, inputs: ServiceInputs) -> list[StreamJob]:
        aggregator = self.aggregator(inputs)
        if not inputs.frames:
            return [aggregator]
        frames = read_frames(
            self._spark,
            inputs.frames,
            inputs.frame_format,
            True,
            self.settings.batch_bytes,
        )
        return [self.producer(frames, inputs.registry), aggregator]

    def _record_late_drops(self, monitor: BatchProgressMonitor) -> None:
        if reports := [report for report in monitor.poll() if report.late_drops]:
            BatchLog(self.home).record(reports)

    def _read_assets(self, uri: str) -> DataFrame:
        if uri.rstrip("/").endswith(".parquet"):
            return self._spark.read.schema(ASSET).parquet(uri)
        return read_asset_csv(self._spark, uri)

    def _open_table(self) -> BarTable:
        settings = self.settings
        if settings.cassandra_catalog:
            name_parts = settings.cassandra_catalog, settings.namespace, settings.table
            return CassandraBarTable(self._spark, *name_parts).create()
        return create_bar_table(
            self.home / TABLES_FOLDER, settings.namespace, settings.table
        )
