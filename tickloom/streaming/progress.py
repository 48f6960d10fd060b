"""State metrics for each micro-batch: watermark, evicted rows and dropped late rows."""

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tickloom.functions.times import EPOCH
from tickloom.schemas import LONG, TIMESTAMP, build_schema
from tickloom.sources.storage import Location
from tickloom.sources.tables import AppendTable

_log = logging.getLogger(__name__)


class BatchReport(NamedTuple):
    """State metrics for one micro-batch.

    ``late_drops`` counts bars, because trades are pre-aggregated before the watermark is applied.
    """

    batch_no: int
    watermark: datetime
    state_rows: int
    updated_rows: int
    evicted_rows: int
    late_drops: int


BATCH_REPORT_SCHEMA = build_schema(
    **dict.fromkeys(BatchReport._fields, LONG) | {"watermark": TIMESTAMP}
)


class BatchLog(AppendTable):
    """An append-only table of a job's batch reports, stored in ``batch_reports`` under ``home``."""

    def __init__(self, home: Location):
        super().__init__(home / "batch_reports", BATCH_REPORT_SCHEMA)
        self.create()

    def record(self, reports: Sequence[BatchReport]) -> None:
        if reports:
            arrow_table = pa.Table.from_pylist([report._asdict() for report in reports])
            self.append(self.location.spark.createDataFrame(arrow_table).coalesce(1))


class BatchProgressMonitor:
    """Tracks a query's progress and reports each completed batch once."""

    def __init__(self, query: StreamingQuery):
        self._query = query
        self._last_batch = -1

    def poll(self) -> list[BatchReport]:
        """Log and return reports for the batches completed since the last call."""
        latest = self._query.lastProgress
        if latest is None or latest.batchId <= self._last_batch:
            return []
        is_only_new_batch = (
            latest.batchId == self._last_batch + 1 and self._is_new_batch(latest)
        )
        updates = [latest] if is_only_new_batch else self._query.recentProgress
        reports = [
            _build_batch_report(progress)
            for progress in updates
            if self._is_new_batch(progress)
        ]
        for report in reports:
            _log.info("%s", report)
            self._last_batch = report.batch_no
        return reports

    def wait(self) -> list[BatchReport]:
        """Like :meth:`poll`, but block until new input has been processed."""
        reports = []
        # processAllAvailable() can return early if a file listing started before the input arrived.
        while not reports:
            self._query.processAllAvailable()
            reports = self.poll()
            if not reports and not self._query.isActive:
                raise RuntimeError(
                    f"{self._query.name} was stopped before its next batch"
                )
        return reports

    def _is_new_batch(self, progress: StreamingQueryProgress) -> bool:
        """Check for an unreported batch, ignoring the progress updates an idle query emits."""
        return progress.batchId > self._last_batch and "addBatch" in progress.durationMs


def _build_batch_report(progress: StreamingQueryProgress) -> BatchReport:
    state_operators = progress.stateOperators
    return BatchReport(
        batch_no=progress.batchId,
        watermark=datetime.fromisoformat(
            progress.eventTime.get("watermark", str(EPOCH))
        ),
        state_rows=sum(operator.numRowsTotal for operator in state_operators),
        updated_rows=sum(operator.numRowsUpdated for operator in state_operators),
        evicted_rows=sum(operator.numRowsRemoved for operator in state_operators),
        late_drops=sum(
            operator.numRowsDroppedByWatermark for operator in state_operators
        ),
    )
