"""Structured Streaming job definitions and checkpoint management."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import to_interval_string
from tickloom.operators.joins import fits_broadcast, join_salted
from tickloom.session import temporary_settings
from tickloom.sources.storage import (
    Location,
    cached,
    scratch_scope,
    generate_unique_name,
)

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# A backlog can open more bars than fit in memory, and a checkpoint's state store provider cannot
# be changed later. Default to RocksDB unless the session configures another provider.
LARGE_STATE_CONF = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
NO_EMPTY_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
POLL_SECONDS = 1

BatchWriter = Callable[[DataFrame, str], bool | None]


@dataclass(frozen=True)
class StreamJob:
    """A job that passes each micro-batch of ``rows`` to ``write``, resuming from ``checkpoint``.

    ``write`` also receives a load ID, which is stable across retries of a batch and unique across
    checkpoints, where batch IDs restart. ``write`` returns False if the load was already written.
    """

    rows: DataFrame
    write: BatchWriter
    checkpoint: Location
    mode: str = "update"
    settings: Mapping[str, str] = field(default_factory=dict)

    def with_settings(self, settings: Mapping[str, str]) -> "StreamJob":
        return replace(self, settings={**self.settings, **settings})

    def start(self, trigger_interval: timedelta = timedelta(0)) -> StreamingQuery:
        """Start a query with a processing-time trigger. It runs until stopped."""
        return self._start(processingTime=to_interval_string(trigger_interval))

    def drain(self, should_stop: Callable[[], bool] = lambda: False) -> StreamingQuery:
        """Process all available input, evict expired state, and return the terminated query."""
        query = self._start(availableNow=True)
        try:
            while not query.awaitTermination(POLL_SECONDS):
                if should_stop():
                    break
        finally:
            query.stop()
        return query

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer_id = self.checkpoint.remember("writer_id", generate_unique_name())

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                if self.write(batch_df, f"{writer_id}.{batch_id}") is False:
                    # Force evaluation: Spark only commits state when the batch is computed.
                    batch_df.write.format("noop").mode("append").save()

        spark = self.rows.sparkSession
        state_conf = {
            key: spark.conf.get(key, value) for key, value in LARGE_STATE_CONF.items()
        }
        with temporary_settings(spark, {**state_conf, **self.settings}):
            return (
                self.rows.writeStream.queryName(self.checkpoint.uri)
                .outputMode(self.mode)
                .foreachBatch(write_batch)
                .option("checkpointLocation", self.checkpoint.uri)
                .trigger(**trigger)
                .start()
            )


def lookup_job(
    bars: DataFrame,
    lookup: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    write: BatchWriter,
    checkpoint: Location,
) -> StreamJob:
    """Build a job that left-joins streaming bars to a static lookup table on symbol.

    The result is passed through ``transform`` and written. A lookup table too large to broadcast is
    joined per micro-batch, salting the symbols that are skewed in that batch.
    """
    if fits_broadcast(lookup):
        joined = bars.join(F.broadcast(lookup), "symbol", "left")
        return StreamJob(transform(joined), write, checkpoint)

    def join_and_write(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            write(
                transform(
                    join_salted(batch_df, lookup, ["symbol"], "window_start", "left")
                ),
                load_id,
            )

    return StreamJob(bars, join_and_write, checkpoint)


class CheckpointHistory:
    """The numbered checkpoints of a job. A restart adds a new one and retains the old ones."""

    def __init__(self, location: Location):
        self._location = location

    def current(self) -> Location:
        """Return the latest checkpoint, creating one if none exists."""
        names = self._names()
        return self._location / names[-1] if names else self.restart()

    def restart(self) -> Location:
        """Stop the job if it is running in this session, and create a new, empty checkpoint."""
        self.stop()
        last_run = max(
            (int(name.removeprefix("run-")) for name in self._names()), default=0
        )
        checkpoint = self._location / f"run-{last_run + 1:06d}"
        checkpoint.make_folder()
        return checkpoint

    def stop(self) -> None:
        for query in self._location.spark.streams.active:
            if (query.name or "").startswith(f"{self._location}/"):
                query.stop()

    def _names(self) -> list[str]:
        return [name for name in self._location.names() if name.startswith("run-")]
