"""User-defined SQL queries over streaming trades and asset metadata."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.joins import SALT, fits_broadcast, salt_skewed_keys
from tickloom.operators.trades import filter_valid_trades
from tickloom.sources.storage import Location
from tickloom.sources.tables import KeyedTable
from tickloom.streaming.bars import WATERMARK_DELAY, snapshot_metadata, with_watermark
from tickloom.streaming.job import StreamJob


def run_sql_with_views(
    spark: SparkSession, statement: str, **views: DataFrame
) -> DataFrame:
    """Run a SQL statement with each DataFrame registered as a temp view named after its keyword.

    The result is a streaming DataFrame if the statement reads a streaming view. The views exist
    only for this statement, and any session views they shadow are restored afterwards.
    """
    shadowed_views = {}
    try:
        for name, df in views.items():
            try:
                df.createTempView(name)
            except AnalysisException:
                shadowed_views[name] = spark.table(name)
                df.createOrReplaceTempView(name)
        return spark.sql(statement)
    finally:
        for name in views:
            spark.catalog.dropTempView(name)
        for name, df in shadowed_views.items():
            df.createTempView(name)


def build_streaming_views(
    records: DataFrame,
    assets: DataFrame,
    historical_trades: DataFrame,
    lateness: timedelta | None = WATERMARK_DELAY,
) -> dict[str, DataFrame]:
    """Build views of the valid streaming ``trades`` and static ``metadata`` (one row per symbol).

    Joining ``salted_metadata`` on symbol and salt returns the same rows as joining ``metadata``,
    but salts historically skewed symbols if the metadata is too large to broadcast.
    """
    trades, metadata = with_watermark(
        filter_valid_trades(records), lateness
    ), snapshot_metadata(assets)
    if fits_broadcast(metadata):
        metadata = F.broadcast(metadata)
        trades, salted_metadata = (
            df.withColumn(SALT, F.lit(0)) for df in (trades, metadata)
        )
    else:
        trades, salted_metadata = salt_skewed_keys(
            trades, metadata, ["symbol"], "arrival_id", historical_trades
        )
    return {"trades": trades, "metadata": metadata, "salted_metadata": salted_metadata}


def sql_job(
    statement: str,
    key_columns: Sequence[str],
    views: Mapping[str, DataFrame],
    output: Location,
    checkpoint: Location,
) -> tuple[StreamJob, KeyedTable]:
    """Return a job that upserts the results of a streaming SQL query by key, and its output table."""
    result_df = run_sql_with_views(output.spark, statement, **views)
    table = KeyedTable(output, result_df.schema, key_columns).create()
    return StreamJob(result_df, table.upsert, checkpoint), table
