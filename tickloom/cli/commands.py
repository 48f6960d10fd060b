"""CLI commands for managing the bar service."""

import signal
from datetime import UTC, datetime, timedelta
from pathlib import Path
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.jobs import bar_table
from tickloom.jobs import registry as registry_jobs
from tickloom.jobs.metadata import publish_metadata
from tickloom.operators import dashboard
from tickloom.operators.assets import deduplicate_assets
from tickloom.schemas import TRADE
from tickloom.sources.metadata import read_file_lines
from tickloom.sources.registry import TRADE_SCHEMA_TEXT
from tickloom.sources.storage import Location
from tickloom.sources.tables import KeyedTable
from tickloom.streaming.service import BarService, ServiceInputs


def register_schema(
    service: BarService, registry: str, file: str | None = None
) -> None:
    """Register an Avro schema file as the topic's latest schema version.

    Without --file, register the six-field trade schema. The service writes messages with the
    registered schema from its next start.
    """
    schema_text = Path(file).read_text() if file else TRADE_SCHEMA_TEXT
    location = Location(service.home.spark, registry)
    schema = registry_jobs.register_schema(
        location, service.settings.topic, schema_text
    )
    print(f"{service.settings.topic} is written with schema {schema.schema_id}")


def start(
    service: BarService,
    inputs: ServiceInputs,
    once: bool = False,
    from_latest: bool = False,
) -> None:
    """Aggregate frames into bars until stopped, resuming from the last checkpoint.

    --once processes the available frames and exits. --from-latest first discards open bars and
    skips the topic's backlog. Without --frames, only the aggregator runs, consuming a topic
    written by external producers.
    """
    if from_latest:
        service.forget_progress(skip_backlog=True)
    if once:
        service.catch_up(inputs)
    else:
        stop_event = Event()
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
        service.serve(inputs, stop_event)


def stop(service: BarService) -> None:
    """Request shutdown of the service using this home directory and wait for it to stop."""
    service.stop_everywhere()


def reset(service: BarService, from_latest: bool = False) -> None:
    """Stop the service and truncate the bar table.

    The next start replays the whole topic or, with --from-latest, processes only new trades.
    """
    service.reset(skip_backlog=from_latest)


def report(service: BarService, latest: int = dashboard.LATEST_BARS) -> DataFrame:
    """Show the bar count, the latest bars and all anomalies."""
    report_df = dashboard.build_status_report(service.table.read(), latest)
    return report_df.orderBy(F.desc("section"), F.desc("start_text"), "symbol")


def overview(
    service: BarService,
    end: datetime | None = None,
    lookback: timedelta = dashboard.OVERVIEW_LOOKBACK,
) -> DataFrame:
    """Show the price, volume and swing series and the feed, up to --end (default: now)."""
    return dashboard.build_overview_panels(_read_recent_bars(service, end, lookback))


def legends(
    service: BarService,
    end: datetime | None = None,
    lookback: timedelta = dashboard.OVERVIEW_LOOKBACK,
) -> DataFrame:
    """Show each symbol's legend values and anomaly count, up to --end (default: now)."""
    return dashboard.build_symbol_overview(_read_recent_bars(service, end, lookback))


def history(
    service: BarService,
    end: datetime | None = None,
    lookback: timedelta = dashboard.HISTORY_LOOKBACK,
) -> DataFrame:
    """Show each symbol's mean prices on a log scale, up to --end (default: now)."""
    return dashboard.build_price_panel(_read_recent_bars(service, end, lookback))


def backfill(service: BarService, trades: str) -> None:
    """Recompute bars from a Parquet trade archive, which must cover whole minutes."""
    trades_df = service.home.spark.read.schema(TRADE).parquet(trades)
    assets_df = deduplicate_assets(service.metadata.read())
    bar_table.backfill(service.table, trades_df, assets_df, service.settings.threshold)


def reflag(service: BarService) -> DataFrame:
    """Recompute anomaly flags for all stored bars using --threshold and show the changed bars."""
    return bar_table.reflag(service.table, service.settings.threshold)


def publish_assets(service: BarService, file: str) -> DataFrame:
    """Replace the asset metadata from a CSV file and show the lines with validation problems.

    A running service continues to use the version it loaded at startup.
    """
    lines_df = read_file_lines(service.home.spark, file)
    return publish_metadata(
        lines_df, service.metadata, service.home / "metadata_problems"
    ).problems


def reenrich(service: BarService) -> DataFrame:
    """Re-enrich all stored bars with the published metadata and show the changed bars."""
    return bar_table.reenrich(
        service.table, deduplicate_assets(service.metadata.read())
    )


def compact(service: BarService) -> None:
    """Compact the bar table and list the superseded directories."""
    if not isinstance(service.table, KeyedTable):
        raise SystemExit("only a Parquet bar table needs compacting")
    bar_table.compact(service.table)
    for uri in service.table.folder.superseded_uris():
        print(uri)


def _read_recent_bars(
    service: BarService, end: datetime | None, lookback: timedelta
) -> DataFrame:
    end = end or datetime.now(UTC)
    return service.table.read(end - lookback, end)


COMMANDS = {
    "register-schema": register_schema,
    "start": start,
    "stop": stop,
    "reset": reset,
    "report": report,
    "overview": overview,
    "legends": legends,
    "history": history,
    "backfill": backfill,
    "reflag": reflag,
    "publish-assets": publish_assets,
    "reenrich": reenrich,
    "compact": compact,
}
