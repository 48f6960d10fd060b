"""Replay archived rows as a stream, one slice at a time, to reproduce late data and job stops."""

import math
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, floor_time
from tickloom.session import temporary_settings
from tickloom.sources.storage import Location
from tickloom.sources.tables import AppendTable
from tickloom.streaming.job import NO_EMPTY_BATCHES_CONF, StreamJob
from tickloom.streaming.progress import BatchLog, BatchReport, BatchProgressMonitor

# Each input split spans few slices, so a task can use concurrent writers and avoid a sort.
_UNSORTED_STAGING_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


class Replay:
    """Stages rows in one parallel write, partitioned by slice, and releases the slices in order.

    Released rows persist in ``home``, alongside the consumer's checkpoint. The first column is the
    row key, and a later replay in the same ``home`` stages only the rows not yet released.
    """

    def __init__(self, rows: DataFrame, slice_expr: Column, home: Location):
        self.batch_log = BatchLog(home)
        self._inbox = AppendTable(home / "inbox", rows.schema).create()
        unreleased = self._inbox.absent(rows, rows.columns[:1]).withColumn(
            "slice", slice_expr
        )
        with temporary_settings(rows.sparkSession, _UNSORTED_STAGING_CONF):
            self._staged = self._inbox.folder.draft(
                lambda staging_dir: unreleased.write.parquet(
                    staging_dir.uri, partitionBy="slice"
                )
            )
        partition_names = [
            name for name in self._staged.names() if name.startswith("slice=")
        ]
        self._pending = deque(
            sorted(int(name.removeprefix("slice=")) for name in partition_names)
        )

    @classmethod
    def by_period(
        cls, rows: DataFrame, home: Location, period: timedelta = HOUR
    ) -> Self:
        """Create one slice per ``received_at`` period, numbered by its start in epoch seconds."""
        return cls(rows, F.unix_seconds(floor_time("received_at", period)), home)

    @classmethod
    def cut_at(
        cls, rows: DataFrame, home: Location, cutoffs: Sequence[datetime]
    ) -> Self:
        """Split on ``received_at``: slice 0 precedes the first cutoff, slice 1 the second, etc."""
        return cls(
            rows,
            sum((F.col("received_at") >= cutoff).cast("int") for cutoff in cutoffs),
            home,
        )

    @classmethod
    def in_arrival_order(
        cls, rows: DataFrame, home: Location, rows_per_slice: int
    ) -> Self:
        """Split into ``arrival_id`` ranges of approximately ``rows_per_slice`` rows each."""
        num_slices = math.ceil(rows.count() / rows_per_slice)
        quantiles = [i / num_slices for i in range(1, num_slices)]
        cutoffs = (
            rows.agg(F.approx_percentile("arrival_id", quantiles)).first()[0]
            if quantiles
            else []
        )
        lower_cutoffs = F.filter(
            F.lit(cutoffs).cast("array<long>"),
            lambda cutoff: cutoff < F.col("arrival_id"),
        )
        return cls(rows, F.size(lower_cutoffs), home)

    def stream(self, latest_for: Location | None = None) -> DataFrame:
        """Stream the released rows, skipping existing ones if ``latest_for`` is a new checkpoint."""
        return self._inbox.read_stream(latest_for)

    def release_through(self, slice_id: int) -> None:
        while self._pending and self._pending[0] <= slice_id:
            self._release_next()

    def drain(self, job: StreamJob, through: int) -> None:
        """Release slices up to and including ``through``, and run the job until it catches up."""
        self.release_through(through)
        job.drain()

    def play(self, job: StreamJob, flush: bool = False) -> None:
        """Run a job that reads :meth:`stream`, with one micro-batch per remaining slice.

        ``flush`` adds an empty batch so that the last slice's watermark takes effect.
        """
        with self._reporting() as reports, _running_job(job, self._inbox) as monitor:
            while self._pending:
                self._release_next()
                reports += monitor.wait()
            if flush:
                self._inbox.nudge()
                reports += monitor.wait()

    def play_through(
        self, upstream: StreamJob, intermediate: AppendTable, downstream: StreamJob
    ) -> Iterator[int]:
        """Like :meth:`play`, but for two jobs chained through an intermediate table.

        Yields each slice ID once both jobs have processed a batch for it, even an empty one.
        """
        with (
            self._reporting() as reports,
            _running_job(upstream, self._inbox) as upstream_monitor,
            _running_job(downstream, intermediate) as downstream_monitor,
        ):
            while self._pending:
                last_commit, slice_id = (
                    intermediate.folder.newest_number(),
                    self._release_next(),
                )
                upstream_monitor.wait()
                if intermediate.folder.newest_number() == last_commit:
                    intermediate.nudge()
                reports += downstream_monitor.wait()
                yield slice_id

    def _release_next(self) -> int:
        slice_id = self._pending.popleft()
        self._inbox.folder.commit((self._staged / f"slice={slice_id}").move_to)
        return slice_id

    @contextmanager
    def _reporting(self) -> Iterator[list[BatchReport]]:
        reports: list[BatchReport] = []
        try:
            yield reports
        finally:
            self.batch_log.record(reports)


@contextmanager
def _running_job(job: StreamJob, source: AppendTable) -> Iterator[BatchProgressMonitor]:
    """Drain any backlog from a previous run, then run the job until the context exits."""
    # An empty batch between two slices would advance the watermark prematurely.
    job = job.with_settings(NO_EMPTY_BATCHES_CONF)
    if source.folder.loads():
        job.drain()
    query = job.start()
    try:
        yield BatchProgressMonitor(query)
    finally:
        query.stop()
