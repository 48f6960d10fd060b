"""Skew-aware window operations that stay parallel when one key holds most of the rows.

A plain ``Window.partitionBy(key)`` sends all of a key's rows to one task, so it is used only after
a count has ruled out hot keys. Otherwise, each key's rows are split into blocks that are processed
in parallel, and only small partial aggregates are exchanged between blocks.

The count evaluates the input one extra time. Callers with a cheaper DataFrame to count, such as
the same trades before parsing, can pass the result of :func:`has_hot_key` as ``is_busy``.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column
from tickloom.functions.times import DAY, floor_to_multiple, to_micros
from tickloom.operators.joins import broadcast_if_small
from tickloom.session import get_shuffle_partitions
from tickloom.sources.storage import materialize

Aggregate = Callable[[ColumnOrName], Column]
WindowMeasures = Callable[[WindowSpec], Mapping[str, Column]]

HOT_KEY_SETTING = "spark.tickloom.busyKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000

ROW_ID = "_row"
_BLOCK = "_block"
_GROUP = "_group"


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results can be merged."""

    value: ColumnOrName
    aggregate: Aggregate
    merge: Callable[[Column, Column], Column]


def total(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable sum that evaluates to 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def running_max(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, F.greatest)


def running_min(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, F.least)


def has_hot_key(
    df: DataFrame, keys: Sequence[ColumnOrName], weight: str | None = None
) -> bool:
    """Return whether any key has enough rows to cause skew.

    A hot key exceeds both the average shuffle partition size and ``spark.tickloom.busyKeyRows``.
    Each row counts once, unless a ``weight`` column is given.
    """
    if not keys:
        return True
    spark = df.sparkSession
    key_counts = df.groupBy(*keys).agg(F.sum(weight or F.lit(1)).alias("_rows"))
    max_rows, total_rows = (
        n or 0 for n in key_counts.agg(F.max("_rows"), F.sum("_rows")).first()
    )
    return max_rows > max(
        _get_hot_key_threshold(spark), total_rows / get_shuffle_partitions(spark)
    )


def sort_into_blocks(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort globally and add a monotonically increasing, non-consecutive ``ROW_ID``.

    There is one block per shuffle partition. Spark resamples the range boundaries on each
    evaluation, so the result is materialized. Tied rows are split by their source partition.
    """
    return materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {_BLOCK: F.spark_partition_id(), ROW_ID: F.monotonically_increasing_id()}
        )
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str = "position",
    size: str | None = None,
    is_busy: bool | None = None,
) -> DataFrame:
    """Add a 1-based row number per key and, if ``size`` names a column, the key's row count."""
    if not _needs_blocks(df, keys, is_busy):
        window = Window.partitionBy(*keys).orderBy(*order_by)
        size_cols = (
            [F.count("*").over(_unbounded_frame(window)).alias(size)] if size else []
        )
        return df.select(
            "*", F.row_number().over(window).cast("long").alias(output_col), *size_cols
        )

    blocks, group_cols = _sort_into_grouped_blocks(df, keys, order_by)
    key_window = Window.partitionBy(*group_cols)
    cumulative_count = F.sum("_rows").over(key_window.orderBy(_BLOCK))
    offsets = (
        blocks.groupBy(*group_cols, _BLOCK)
        .agg(F.count("*").alias("_rows"), F.max(ROW_ID).alias("_last"))
        .select(
            F.struct(*group_cols, _BLOCK).alias("_piece"),
            (cumulative_count - F.col("_last")).alias("_shift"),
            F.sum("_rows").over(key_window).alias("_size"),
        )
    )
    # Without keys, there is only one offset per shuffle partition, so broadcasting is safe.
    offsets = broadcast_if_small(materialize(offsets)) if keys else F.broadcast(offsets)
    return blocks.join(
        offsets, F.struct(*group_cols, _BLOCK) == F.col("_piece")
    ).select(
        *df.columns,
        (F.col(ROW_ID) + F.col("_shift")).alias(output_col),
        *([F.col("_size").alias(size)] if size else []),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    preceding: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate] | None = None,
    is_busy: bool | None = None,
) -> DataFrame:
    """Add per-key aggregates: ``preceding`` over earlier rows only, ``overall`` over all rows."""
    overall = overall or {}
    if not _needs_blocks(df, keys, is_busy):
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.select(
            "*",
            *_build_running_columns(window, preceding, overall, lambda _: F.lit(None)),
        )

    blocks, group_cols = _sort_into_grouped_blocks(df, keys, order_by)
    partials = blocks.groupBy(*group_cols, _BLOCK).agg(
        *[
            agg.aggregate(agg.value).alias(name)
            for name, agg in {**preceding, **overall}.items()
        ]
    )
    all_blocks = Window.partitionBy(*group_cols)
    earlier_blocks = _preceding_frame(all_blocks.orderBy(_BLOCK))
    # Only keys that span multiple blocks need a carry-over: at most two rows per shuffle partition.
    carryovers = partials.select(
        F.struct(*group_cols, _BLOCK).alias("_piece"),
        F.count("*").over(all_blocks).alias("_blocks"),
        *[
            agg.aggregate(name).over(earlier_blocks).alias(name)
            for name, agg in preceding.items()
        ],
        *[
            agg.aggregate(name).over(all_blocks).alias(name)
            for name, agg in overall.items()
        ],
    ).filter(F.col("_blocks") > 1)

    block_window = Window.partitionBy(_BLOCK, *group_cols).orderBy(ROW_ID)
    return (
        blocks.repartitionById(get_shuffle_partitions(df.sparkSession), _BLOCK)
        .join(
            F.broadcast(carryovers),
            F.struct(*group_cols, _BLOCK) == F.col("_piece"),
            "left",
        )
        .select(
            *df.columns,
            *_build_running_columns(block_window, preceding, overall, F.col),
        )
    )


def with_range_window(
    df: DataFrame,
    keys: Sequence[str],
    order_col: ColumnOrName,
    measures: WindowMeasures,
    block_size: int,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window measures over an integer range bounded by ``before`` and ``after``.

    ``measures`` receives a window ordered by ``order_col``. Rows near a block boundary are
    replicated into the adjacent block, so every row has a complete window frame.
    """
    order_value = F.col("_at")
    block_starts = F.sequence(
        floor_to_multiple(order_value - after, block_size),
        floor_to_multiple(order_value + before, block_size),
        F.lit(block_size).cast("long"),
    )
    return (
        df.withColumn("_at", as_column(order_col))
        .withColumn(_BLOCK, F.explode(block_starts))
        .withColumns(
            dict(measures(Window.partitionBy(*keys, _BLOCK).orderBy(order_value)))
        )
        .filter(F.col(_BLOCK) == floor_to_multiple(order_value, block_size))
        .drop("_at", _BLOCK)
    )


def with_row_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: WindowMeasures,
    max_offset: int,
    is_busy: bool | None = None,
) -> DataFrame:
    """Add per-key window measures over at most ``max_offset`` rows in each direction."""
    if not _needs_blocks(df, keys, is_busy):
        return df.withColumns(
            dict(measures(Window.partitionBy(*keys).orderBy(*order_by)))
        )
    numbered = with_row_number(df, [], [*keys, *order_by], "_position")
    block_size = max(_get_hot_key_threshold(df.sparkSession) // 10, 10 * max_offset)
    windowed = with_range_window(
        numbered, keys, "_position", measures, block_size, max_offset, max_offset
    )
    return windowed.drop("_position")


def with_bar_window(
    bars: DataFrame,
    measures: WindowMeasures,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
) -> DataFrame:
    """Apply :func:`with_range_window` per symbol in one-day blocks; see :func:`time_frame`."""
    start = F.unix_micros("window_start")
    block_size = to_micros(DAY)
    return with_range_window(
        bars,
        ["symbol"],
        start,
        measures,
        block_size,
        to_micros(before),
        to_micros(after),
    )


def time_frame(window: WindowSpec, start: timedelta, end: timedelta) -> WindowSpec:
    """Return a range frame between two inclusive offsets from the current bar's start time."""
    return window.rangeBetween(to_micros(start), to_micros(end))


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: int,
    block_size: int,
    measures: Mapping[str, Aggregate],
) -> DataFrame:
    """Merge each key's integer intervals that overlap or are at most ``max_gap`` apart.

    Intervals are merged within blocks first. Only those near a block boundary (two per block
    when ``max_gap`` is small) are then merged in a single task per key.
    """

    def merge_within_blocks(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys, _BLOCK).orderBy(start)
        max_end = F.max(end).over(_preceding_frame(window))
        new_start = F.when(
            F.coalesce(F.col(start) - max_end > max_gap, F.lit(True)), F.col(start)
        )
        return (
            df.withColumn("_opening", new_start)
            .withColumn(start, F.max("_opening").over(window))
            .groupBy(*keys, _BLOCK, start)
            .agg(
                *[
                    agg_fn(name).alias(name)
                    for name, agg_fn in {end: F.max, **measures}.items()
                ]
            )
        )

    block = F.col(_BLOCK)
    block_starts = F.sequence(
        floor_to_multiple(start, block_size),
        floor_to_multiple(end, block_size),
        F.lit(block_size).cast("long"),
    )
    clipped = intervals.withColumn(_BLOCK, F.explode(block_starts)).withColumns(
        {
            start: F.greatest(start, block),
            end: F.least(end, block + block_size),
            **{name: F.when(F.col(start) >= block, F.col(name)) for name in measures},
        }
    )
    is_interior = (F.col(start) - block > max_gap) & (
        block + block_size - F.col(end) > max_gap
    )
    merged = merge_within_blocks(clipped).withColumn(_BLOCK, F.when(is_interior, block))
    return merge_within_blocks(merged).drop(_BLOCK)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return each key's top ``n`` rows with their ``position``. Spark limits before the shuffle."""
    return (
        df.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
        .filter(F.col("position") <= n)
        .withColumn("position", F.col("position").cast("long"))
    )


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def _needs_blocks(df: DataFrame, keys: Sequence[str], is_busy: bool | None) -> bool:
    return has_hot_key(df, keys) if is_busy is None else is_busy


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _build_running_columns(
    window: WindowSpec,
    preceding: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate],
    get_carryover: Callable[[str], Column],
) -> list[Column]:
    """Build window aggregate columns, combined with the carry-over from other blocks."""
    preceding_frame = _preceding_frame(window)
    full_frame = _unbounded_frame(window)
    return [
        agg.merge(
            get_carryover(name), agg.aggregate(agg.value).over(preceding_frame)
        ).alias(name)
        for name, agg in preceding.items()
    ] + [
        F.coalesce(
            get_carryover(name), agg.aggregate(agg.value).over(full_frame)
        ).alias(name)
        for name, agg in overall.items()
    ]


def _sort_into_grouped_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> tuple[DataFrame, list[str]]:
    if keys:
        return sort_into_blocks(df, [*keys, *order_by]), list(keys)
    return sort_into_blocks(df.withColumn(_GROUP, F.lit(0)), order_by), [_GROUP]
