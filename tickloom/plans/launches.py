"""End-to-end plans that launch the bar service, query its output and reconcile its input."""

import logging
from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import EPOCH, HOUR
from tickloom.operators import reconciliation
from tickloom.operators.dashboard import OVERVIEW_LOOKBACK, build_symbol_overview
from tickloom.operators.frames import validate_contract
from tickloom.operators.messages import resolve_messages
from tickloom.plans.inputs import resolve_workspace
from tickloom.plans.topics import MIXED_TOPIC
from tickloom.schemas import BAR, LONG, get_column_types, build_schema
from tickloom.sources.bar_tables import BarTable, create_bar_table
from tickloom.sources.datasets import dataset_uri, read_dataset
from tickloom.sources.registry import get_schema_history
from tickloom.sources.storage import materialize
from tickloom.sources.tables import KeyedTable
from tickloom.streaming.replay import Replay
from tickloom.streaming.service import BarService, ServiceInputs, ServiceConfig

_log = logging.getLogger(__name__)


def launch_frames_to_bar_table(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Bootstrap and run the full service, from raw frames through the topic to the bar table.

    Creates the topic and the table, publishes the metadata, runs the producer and then the
    aggregator, and returns the stored bars. A rerun with the same ``home`` processes only new
    frames.
    """
    with BarService(
        spark, ServiceConfig(resolve_workspace(spark, home).uri, lateness=None)
    ) as service:
        service.catch_up(_build_inputs(data_dir, frames="raw_frames"))
        return service.table.read()


def launch_aggregator_from_topic(
    spark: SparkSession,
    data_dir: str,
    topic: str = MIXED_TOPIC,
    home: str | None = None,
) -> DataFrame:
    """Run only the aggregator on a captured, externally produced topic with evolving schemas.

    Messages are deduplicated by offset and decoded with the schema version in their header. The
    backlog runs as one batch, so none of it is late. A one-minute watermark then bounds the state.
    """
    with BarService(
        spark, ServiceConfig(resolve_workspace(spark, home).uri, topic)
    ) as service:
        service.catch_up(_build_inputs(data_dir, captured="topic_messages"))
        return service.table.read()


def serve_live_bar_table(
    spark: SparkSession,
    data_dir: str,
    lookback: timedelta = OVERVIEW_LOOKBACK,
    home: str | None = None,
) -> DataFrame:
    """Return hourly snapshots of dashboard legend values and anomaly counts from the bar table.

    Frames are ingested an hour at a time. Each refresh reads the table, including open bars, before
    the next hour is ingested. Snapshots are persisted, so later frames never change them.
    """
    with BarService(
        spark, ServiceConfig(resolve_workspace(spark, home).uri, lateness=None)
    ) as service:

        def build_snapshot(refresh_at: datetime) -> DataFrame:
            overview = build_symbol_overview(
                service.table.read(refresh_at - lookback, refresh_at)
            )
            return overview.select(F.lit(refresh_at).alias("refresh_at"), "*")

        location = service.home / "refreshes"
        key_columns = ["refresh_at", "symbol"]
        snapshots = KeyedTable(
            location, build_snapshot(EPOCH).schema, key_columns
        ).create()
        for hour_start in _ingest_hourly_batches(service, data_dir, service.table):
            snapshots.upsert(build_snapshot(hour_start + HOUR))
        return snapshots.read()


def reconcile_frames_to_bars(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Replay captured frames through the service in hourly batches and reconcile counts by symbol.

    Compares counts from the raw frames and the stored quarantine, topic and bar table. Symbols
    with mismatched counts are written to ``unbalanced`` under ``home``, and a warning is logged.
    """
    with BarService(
        spark, ServiceConfig(resolve_workspace(spark, home).uri)
    ) as service:
        schema_with_count = build_schema(**get_column_types(BAR), trade_count=LONG)
        table = create_bar_table(
            service.home, name="counted_bars", schema=schema_with_count
        )
        for hour_start in _ingest_hourly_batches(service, data_dir, table):
            _log.info("stored the bars of the frames received from %s", hour_start)

    settings = service.settings
    schema_history = get_schema_history(
        read_dataset(spark, data_dir, "schema_versions"), settings.topic
    )
    records = resolve_messages(
        service.topic.log.read(load_column="batch_no"), schema_history
    )
    symbol_counts = materialize(
        reconciliation.reconcile_counts(
            validate_contract(read_dataset(spark, data_dir, "raw_frames")),
            service.quarantine.read(),
            reconciliation.count_watermark_outcomes(records, settings.lateness),
            table.read(),
        )
    )
    mismatch_table = KeyedTable(
        service.home / "unbalanced", symbol_counts.schema, ["symbol"]
    ).create()
    mismatch_table.replace(symbol_counts.filter(~reconciliation.is_reconciled()))
    if mismatch_count := mismatch_table.read().count():
        _log.warning(
            "%d symbols do not balance; see %s", mismatch_count, mismatch_table.location
        )
    return symbol_counts.select("symbol", *reconciliation.COUNT_COLUMNS)


def _build_inputs(data_dir: str, **datasets: str) -> ServiceInputs:
    datasets |= {"registry": "schema_versions", "assets": "assets"}
    return ServiceInputs(
        **{field: dataset_uri(data_dir, name) for field, name in datasets.items()}
    )


def _ingest_hourly_batches(
    service: BarService, data_dir: str, table: BarTable
) -> Iterator[datetime]:
    """Ingest frames in hourly batches, yielding each hour's start once its bars are written."""
    inputs = _build_inputs(data_dir)
    home = service.home
    replay = Replay.by_period(read_dataset(home.spark, data_dir, "raw_frames"), home)
    producer = service.producer(replay.stream(), inputs.registry)
    aggregator = service.aggregator(inputs, table)
    for epoch_seconds in replay.play_through(producer, service.topic.log, aggregator):
        yield EPOCH + timedelta(seconds=epoch_seconds)
