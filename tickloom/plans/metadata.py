"""Plans for publishing and validating asset metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.metadata import publish_metadata
from tickloom.operators import assets
from tickloom.plans.inputs import stored_bars, read_trade_records, resolve_workspace
from tickloom.sources.datasets import read_dataset
from tickloom.sources.metadata import SharedMetadata


def publish_asset_metadata(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Overwrite the shared metadata with the new file, report invalid lines, and read it back.

    The published metadata is deduplicated by symbol; ``line_count`` is the number of source lines
    for each symbol before deduplication.
    """
    workspace = resolve_workspace(spark, home)
    shared_metadata = SharedMetadata(workspace / "metadata")
    if not shared_metadata.exists():
        shared_metadata.publish(read_dataset(spark, data_dir, "assets"))
    lines = read_dataset(spark, data_dir, "asset_file_lines")
    published_assets = publish_metadata(
        lines, shared_metadata, workspace / "metadata_problems"
    ).assets
    line_counts = published_assets.select(
        "symbol", F.col("row_count").alias("line_count")
    )
    return shared_metadata.read().join(line_counts, "symbol", "left")


def metadata_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current metadata as the shared CSV without deduplication, and read it back."""
    shared_metadata = SharedMetadata(resolve_workspace(spark))
    shared_metadata.publish(read_dataset(spark, data_dir, "assets"))
    return shared_metadata.read()


def asset_metadata_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the new metadata file against the current version and count the affected bars.

    Use this as a dry run when editing the file. Returns one row per added, removed or changed
    symbol, with its old and new values.
    """
    old_assets = read_dataset(spark, data_dir, "assets")
    new_assets = assets.parse_asset_lines(
        read_dataset(spark, data_dir, "asset_file_lines")
    )
    return assets.diff_asset_versions(
        old_assets, new_assets, stored_bars(spark, data_dir)
    )


def metadata_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report symbols that are missing from metadata, duplicated, never traded or likely misspelled.

    Returns one row per symbol in either table. Bars for a symbol with no metadata have no name or
    category, often only because of a case or whitespace mismatch in the join key.
    """
    return assets.check_asset_coverage(
        read_trade_records(spark, data_dir), read_dataset(spark, data_dir, "assets")
    )
