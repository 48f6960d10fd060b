"""Read raw frames from files landed by a feed client.

``parquet`` and ``json`` files contain frame_id, received_at and frame_text. ``text`` files contain
one raw frame per line; their frame_id is generated here, and received_at is set to the file's
modification time.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.schemas import FRAME, STRING, build_schema
from tickloom.sources.datasets import MAX_BATCH_BYTES, stream_files

FORMATS = ("parquet", "json", "text")

_BATCH_TIME = "batch_time"
_ROWS_PER_TASK = 2**33


def read_frames(
    spark: SparkSession,
    uri: str,
    file_format: str = "parquet",
    streaming: bool = False,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read frames from a file or directory, as a batch or as a stream that picks up new files.

    Streams do not support row numbering, so text frames get their IDs from :func:`assign_frame_ids`.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"frames can be landed as {', '.join(FORMATS)}, not as {file_format}"
        )
    schema = build_schema(value=STRING) if file_format == "text" else FRAME
    reader = (
        (spark.readStream if streaming else spark.read)
        .format(file_format)
        .schema(schema)
    )
    raw_df = stream_files(reader, uri, batch_bytes) if streaming else reader.load(uri)
    if file_format != "text":
        return raw_df
    frames_df = raw_df.select(
        *alias_columns(
            frame_id=(
                F.lit(None).cast("long")
                if streaming
                else F.monotonically_increasing_id()
            ),
            received_at="_metadata.file_modification_time",
            frame_text="value",
        )
    )
    return (
        frames_df.withColumn(_BATCH_TIME, F.current_timestamp())
        if streaming
        else frames_df
    )


def assign_frame_ids(batch_df: DataFrame) -> DataFrame:
    """Assign unique IDs in line order to a cached micro-batch of text frames.

    Frames in other formats keep their existing IDs. New IDs start at the batch timestamp in
    nanoseconds, which the checkpoint preserves across retries. Throughput is always below one
    frame per nanosecond, so the ID ranges of consecutive batches do not overlap.
    """
    if _BATCH_TIME not in batch_df.columns:
        return batch_df
    partition_id = F.spark_partition_id()
    partition_sizes = dict(batch_df.groupBy(partition_id).count().collect())
    partition_offsets = np.cumsum(
        [
            0,
            *(
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0))
            ),
        ]
    )
    row_index = (
        F.get(F.lit(partition_offsets), partition_id)
        + F.monotonically_increasing_id() % _ROWS_PER_TASK
    )
    return batch_df.withColumn(
        "frame_id", F.unix_micros(_BATCH_TIME) * 1000 + row_index
    ).drop(_BATCH_TIME)
