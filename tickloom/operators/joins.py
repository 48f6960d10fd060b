"""Join a large DataFrame to a lookup with few rows per key, handling skew and large lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tickloom.functions.columns import ColumnOrName
from tickloom.session import get_shuffle_partitions
from tickloom.sources.storage import materialize

BROADCAST_LIMIT_SETTING = "spark.tickloom.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_BYTES_PER_VALUE = 16
_SAMPLE_ROWS_PER_PARTITION = 1000

SALT = "salt"

Keys = Sequence[str]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within ``spark.tickloom.broadcastLimitBytes``."""
    row_bytes = F.lit(_BYTES_PER_VALUE * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= int(limit)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast the static side of a stream-static join if it fits, as AQE cannot re-plan it."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Keys,
    salt_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to a lookup, using a broadcast if it fits and a salted shuffle if not."""
    return join_materialized_lookup(df, materialize(lookup), on, salt_by, how)


def join_materialized_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Keys,
    salt_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Like :func:`join_lookup`, for an already materialized lookup whose size is cheap to check."""
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    return join_salted(df, lookup, on, salt_by, how)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    on: Keys,
    salt_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Detect and salt the hot keys in ``df``, then shuffle join it to the lookup."""
    salted_df, salted_lookup = salt_skewed_keys(df, lookup, on, salt_by, traffic=df)
    return salted_df.join(salted_lookup, [*on, SALT], how).drop(SALT)


def salt_skewed_keys(
    df: DataFrame,
    lookup: DataFrame,
    on: Keys,
    salt_by: ColumnOrName,
    traffic: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt`` to both sides as an extra join key, so that no key overloads a partition.

    Rows whose keys are hot in ``traffic`` are salted by a hash of ``salt_by``, and only those keys'
    lookup rows are replicated. For a stream, ``traffic`` is a batch of its earlier rows. Hot keys
    are detected from a small sample, which affects only partitioning and not the join result.
    """
    on = list(on)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_rows = max(traffic.count(), 1)
    rows_per_partition = min(_SAMPLE_ROWS_PER_PARTITION, num_rows / num_partitions)
    key_counts = (
        traffic.sample(min(rows_per_partition * num_partitions / num_rows, 1.0), seed=0)
        .groupBy(*on)
        .count()
    )
    salts_per_key = F.ceil(4 * F.col("count") / rows_per_partition).alias("_salts")
    # Safe to broadcast: fewer than 2 * num_partitions keys can exceed half an average partition.
    hot_keys = F.broadcast(
        materialize(
            key_counts.filter(F.col("count") > rows_per_partition / 2).select(
                *on, salts_per_key
            )
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(hot_keys, on, "left").withColumn(
        SALT, F.pmod(F.xxhash64(salt_by), num_salts)
    )
    salted_lookup = lookup.join(hot_keys, on, "left").withColumn(
        SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.drop("_salts"), salted_lookup.drop("_salts")
