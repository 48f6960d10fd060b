"""Dataset readers and workspace helpers shared by the plans.

For plans that need only current bars and metadata, ``data_dir`` may be a bar service's home.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.assets import deduplicate_assets
from tickloom.operators.revisions import get_current_bars
from tickloom.sources.bar_tables import (
    NAMESPACE,
    TABLE,
    open_bar_table,
    create_bar_table,
)
from tickloom.sources.datasets import read_dataset, stream_dataset
from tickloom.sources.metadata import SharedMetadata
from tickloom.sources.storage import Location, create_scratch_folder
from tickloom.sources.tables import KeyedTable
from tickloom.streaming.service import METADATA_FOLDER, TABLES_FOLDER

# Default timestamp at which the restart plans interrupt their stream.
STOPPED_AT = datetime(2024, 5, 15, 0, 23, 20, tzinfo=UTC)


def resolve_workspace(spark: SparkSession, home: str | None = None) -> Location:
    """Return the folder for a plan's tables and checkpoints: ``home`` or a new scratch folder."""
    return Location(spark, home) if home else create_scratch_folder(spark, "plan")


def read_trade_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "trades")


def read_trade_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_dataset(spark, data_dir, "trades")


def read_bar_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the trade columns needed for bars, to minimize the data staged for a replay."""
    columns = (
        "arrival_id",
        "received_at",
        "symbol",
        "price_text",
        "quantity_text",
        "trade_time_ms",
    )
    return read_trade_records(spark, data_dir).select(*columns)


def find_service_bar_table(spark: SparkSession, data_dir: str) -> KeyedTable | None:
    """Return the service's bar table if ``data_dir`` is a service home, otherwise ``None``."""
    table = open_bar_table(
        Location(spark, str(data_dir)) / TABLES_FOLDER / NAMESPACE / TABLE
    )
    return table if table.exists() else None


def read_deduplicated_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current asset metadata, deduplicated by symbol."""
    if find_service_bar_table(spark, data_dir):
        return deduplicate_assets(
            SharedMetadata(Location(spark, data_dir) / METADATA_FOLDER).read()
        )
    return deduplicate_assets(read_dataset(spark, data_dir, "assets"))


def stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read current bars from the service table, falling back to the latest ``bar_updates`` rows."""
    table = find_service_bar_table(spark, data_dir)
    return (
        table.read()
        if table
        else get_current_bars(read_dataset(spark, data_dir, "bar_updates"))
    )


def open_seeded_bar_table(home: Location, data_dir: str) -> KeyedTable:
    """Open the bar table in ``home``, seeding it with stored bars if it was never written to."""
    table = create_bar_table(home)
    if not table.folder.loads():
        table.replace(stored_bars(home.spark, data_dir))
    return table
