"""Readers for input datasets, stored as ``<name>.parquet`` files or directories in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tickloom import schemas

# Large enough to saturate a big cluster, but small enough to reprocess after a failure.
MAX_BATCH_BYTES = 512 * 1024**3
# By default a file stream skips files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

DATASETS = {
    "raw_frames": schemas.FRAME,
    "topic_messages": schemas.FETCHED_MESSAGE,
    "schema_versions": schemas.SCHEMA_VERSION,
    "trades": schemas.TRADE,
    "assets": schemas.ASSET,
    "asset_file_lines": schemas.FILE_LINE,
    "bar_updates": schemas.BAR_UPDATE,
    "series_frames": schemas.SERIES_FRAME,
    "range_requests": schemas.RANGE_REQUEST,
}


def dataset_uri(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(DATASETS[name]).parquet(dataset_uri(data_dir, name))


def stream_dataset(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a dataset, reading existing files first and then new files as they arrive."""
    reader = spark.readStream.format("parquet").schema(DATASETS[name])
    return stream_files(reader, dataset_uri(data_dir, name), batch_bytes)


def stream_files(
    reader: DataStreamReader, uri: str, batch_bytes: int | None = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream a file or directory with a soft limit of ``batch_bytes`` per micro-batch.

    Files are read in modification-time order, which may differ from row order. Jobs that depend
    on row order should pass ``None`` to process the backlog in a single batch.
    """
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source rejects a single-file path but accepts a glob that matches only that file.
    parent, separator, name = uri.rstrip("/").rpartition("/")
    return reader.options(**UNLIMITED_FILE_AGE_OPTIONS).load(
        f"{parent}{separator}{{{name}}}"
    )
