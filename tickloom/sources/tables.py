"""Parquet tables built from atomic loads, so that retried writes are idempotent."""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tickloom.functions.times import utc_date
from tickloom.schemas import BOOLEAN, STRING, get_column_types, build_schema
from tickloom.sources.datasets import UNLIMITED_FILE_AGE_OPTIONS
from tickloom.sources.loads import (
    LOAD_COLUMN,
    RETENTION,
    Load,
    LoadFolder,
    Writer,
    get_active_loads,
    load_number,
)
from tickloom.sources.storage import Location

COMPACTION_INTERVAL_LOADS = 32

_DAY_PARTITION_COLUMN = "load_day"
_TOMBSTONE_COLUMN = "is_deleted"


class _BaseTable:
    def __init__(
        self, location: Location, schema: StructType, retention: timedelta = RETENTION
    ):
        self.location = location
        self.schema = build_schema(**get_column_types(schema))
        self.folder = LoadFolder(location, retention)

    def create(self) -> Self:
        """Create the table if it does not exist. Raises ValueError on a schema mismatch."""
        expected_schema = self.schema.simpleString()
        stored_schema = self.location.remember("_columns", expected_schema)
        if stored_schema != expected_schema:
            raise ValueError(
                f"{self.location} holds {stored_schema}, not {expected_schema}"
            )
        return self

    def exists(self) -> bool:
        return (self.location / "_columns").exists()

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema)

    def _scan(self, loads: Sequence[Load], read_schema: StructType) -> DataFrame:
        spark = self.location.spark
        if loads:
            reader = spark.read.schema(read_schema).option(
                "basePath", self.location.uri
            )
            return reader.parquet(*map(self.folder.uri_of, loads))
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.location}")
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in read_schema
        ]
        return spark.range(1).select(*null_columns).limit(0)


class AppendTable(_BaseTable):
    """An append-only table, used for archives, quarantines, logs and topics."""

    def __init__(
        self, location: Location, schema: StructType, partition_by: Sequence[str] = ()
    ):
        super().__init__(location, schema)
        self.partition_by = list(partition_by)
        column_types = get_column_types(self.schema)
        partition_types = {
            LOAD_COLUMN: STRING,
            **{name: column_types.pop(name) for name in partition_by},
        }
        self._stored = build_schema(**column_types, **partition_types)

    def append(self, df: DataFrame, load_id: str | None = None) -> bool:
        """Append the rows. Returns False without writing if ``load_id`` was already committed."""
        writer = self._conform(df).write.partitionBy(*self.partition_by)
        return (
            self.folder.commit(
                lambda staging_dir: writer.parquet(staging_dir.uri), load_id
            )
            is not None
        )

    def append_or_reject(
        self, df: DataFrame, reject_table: "AppendTable", where: Column
    ) -> None:
        """Append rows matching ``where`` to ``reject_table`` and the rest to this table, in one pass.

        ``df`` must have the columns of both tables. The tables must have the same partition columns
        and be on the same file system.
        """
        is_rejected = F.coalesce(where, F.lit(False))
        column_types = {
            **get_column_types(self.schema),
            **get_column_types(reject_table.schema),
        }
        output_columns = []
        for name, data_type in column_types.items():
            in_target_schema = F.when(is_rejected, name in reject_table.schema.names)
            in_target_schema = in_target_schema.otherwise(name in self.schema.names)
            output_columns.append(
                F.when(in_target_schema, F.col(name)).cast(data_type).alias(name)
            )
        flagged_df = df.select(is_rejected.alias("is_rejected"), *output_columns)
        writer = flagged_df.write.partitionBy("is_rejected", *self.partition_by)
        staging_dir = self.folder.draft(lambda folder: writer.parquet(folder.uri))
        for partition, table in (
            ("is_rejected=true", reject_table),
            ("is_rejected=false", self),
        ):
            if partition in staging_dir.names():
                table.folder.commit((staging_dir / partition).move_to)

    def absent(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the table."""
        return df.join(self.read().select(*key), list(key), "left_anti")

    def read(self, load_column: str | None = None) -> DataFrame:
        """Read all rows, optionally adding each row's load number as ``load_column``."""
        load_columns = [load_number().alias(load_column)] if load_column else []
        return self._scan(self.folder.live(), self._stored).select(
            *self.schema.names, *load_columns
        )

    def nudge(self) -> None:
        """Commit an empty Parquet file to trigger a micro-batch in streams that read the table."""
        empty_df = self._scan([], self.schema).drop(*self.partition_by)
        partition_path = "".join(f"/{name}=0" for name in self.partition_by)
        self.folder.commit(
            lambda staging_dir: empty_df.write.parquet(staging_dir.uri + partition_path)
        )

    def read_stream(self, latest_for: Location | None = None) -> DataFrame:
        """Read the table as a stream, starting from its first load.

        Pass the stream's checkpoint as ``latest_for`` to skip the loads that existed when that
        checkpoint was first used. Restarting from the checkpoint skips no additional loads.
        """
        reader = self.location.spark.readStream.schema(self._stored).options(
            **UNLIMITED_FILE_AGE_OPTIONS
        )
        df = reader.parquet(self.location.uri)
        if latest_for is not None:
            start_after = latest_for.remember(
                "start_after", str(self.folder.newest_number())
            )
            df = df.filter(load_number() > int(start_after))
        return df.select(*self.schema.names)


class KeyedTable(_BaseTable):
    """A merge-on-read table whose current row for each key is the one from the latest load.

    Writes store only the changed rows, and reads resolve the latest version. Every ``fold_loads``
    loads of equal span are compacted into one, so readers open few loads even after a long-running
    stream. If ``time_key`` is set, it must be a key column; files are then partitioned by UTC day
    so that time range reads can prune partitions.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        key: Sequence[str],
        time_key: str | None = None,
        fold_loads: int = COMPACTION_INTERVAL_LOADS,
        retention: timedelta = RETENTION,
    ):
        if time_key is not None and time_key not in key:
            raise ValueError(f"the time key {time_key} must be part of the key")
        super().__init__(location, schema, retention)
        self.key = list(key)
        self._time_key = time_key
        self._fold_loads = fold_loads
        self._changed_columns = [*self.schema.names, _TOMBSTONE_COLUMN]
        partition_types = {
            LOAD_COLUMN: STRING,
            **({_DAY_PARTITION_COLUMN: DateType()} if time_key else {}),
        }
        self._stored = build_schema(
            **get_column_types(self.schema),
            **{_TOMBSTONE_COLUMN: BOOLEAN},
            **partition_types,
        )

    def upsert(
        self, df: DataFrame, load_id: str | None = None, delete: DataFrame | None = None
    ) -> bool:
        """Upsert full rows and delete the keys in ``delete`` in one atomic commit.

        As in a SQL ``MERGE``, keys must be unique. Returns False if ``load_id`` was already committed.
        """
        changes = self._as_changes(df)
        if delete is not None:
            tombstones = delete.select(*self.key, F.lit(True).alias(_TOMBSTONE_COLUMN))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        loads = self.folder.commit(self._writer(changes), load_id)
        if loads is not None:
            self.folder.clear_expired(self._fold_newest(loads))
        return loads is not None

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        self.folder.replace(self._bulk_writer(self._as_changes(df)))

    def truncate(self) -> None:
        """Remove all rows, preserving the schema."""
        self.folder.replace(Location.make_folder)

    def compact(self) -> None:
        """Compact the table into one load so reads need no shuffle. Concurrent writes are safe."""
        loads = self.folder.live()
        if len(loads) > 1:
            current_df = self._latest(loads).filter(~F.col(_TOMBSTONE_COLUMN))
            self.folder.commit_in_place_of(loads, self._bulk_writer(current_df))

    def read(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        before: str | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally with a time key between ``start`` and ``end`` inclusive.

        ``before`` excludes the load with that id and all later loads. A retried batch passes its
        own id to read the same snapshot as its first attempt.
        """
        predicate = F.lit(True)
        if start is not None:
            predicate &= (F.col(_DAY_PARTITION_COLUMN) >= utc_date(F.lit(start))) & (
                F.col(self._time_key) >= start
            )
        if end is not None:
            predicate &= (F.col(_DAY_PARTITION_COLUMN) <= utc_date(F.lit(end))) & (
                F.col(self._time_key) <= end
            )
        return self._current(before, lambda df: df.filter(predicate))

    def read_keys(self, keys: DataFrame, before: str | None = None) -> DataFrame:
        """Read the current rows for ``keys``. Joining on the day as well enables partition pruning."""
        keys = self._with_day(keys.select(*self.key))
        return self._current(
            before, lambda df: df.join(keys, keys.columns, "left_semi")
        )

    def read_days(self, days: Sequence[date]) -> DataFrame:
        """Read the current rows whose time key falls on one of the given UTC days."""
        return self._current(
            None, lambda df: df.filter(F.col(_DAY_PARTITION_COLUMN).isin(*days))
        )

    def read_since(self, baseline_number: int) -> DataFrame:
        """Read the current rows with an ``origin`` of kept, replaced or added since the given load."""
        in_baseline = F.col(LOAD_COLUMN) <= baseline_number
        was_absent = F.coalesce(
            F.max_by(_TOMBSTONE_COLUMN, F.when(in_baseline, F.col(LOAD_COLUMN))),
            F.lit(True),
        )
        origin = (
            F.when(F.every(in_baseline), "kept")
            .when(was_absent, "added")
            .otherwise("replaced")
        )
        df = self._resolved(
            self._scan(self.folder.live(), self._stored), origin.alias("origin")
        )
        return df.filter(~F.col(_TOMBSTONE_COLUMN)).select(*self.schema.names, "origin")

    def _current(
        self, before: str | None, apply_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        changes = self._latest(self.folder.live(before), apply_filter)
        return changes.filter(~F.col(_TOMBSTONE_COLUMN)).select(*self.schema.names)

    def _latest(
        self,
        loads: Sequence[Load],
        apply_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest change for each key in ``loads``, including tombstones."""
        df = apply_filter(self._scan(loads, self._stored))
        return (self._resolved(df) if len(loads) > 1 else df).select(
            *self._changed_columns
        )

    def _resolved(self, df: DataFrame, *extra_aggregates: Column) -> DataFrame:
        value_columns = [name for name in self._changed_columns if name not in self.key]
        latest_values = [
            F.max_by(name, LOAD_COLUMN).alias(name) for name in value_columns
        ]
        return (
            df.withColumn(LOAD_COLUMN, load_number())
            .groupBy(*self.key)
            .agg(*latest_values, *extra_aggregates)
        )

    def _fold_newest(self, loads: list[Load]) -> list[Load]:
        """Compact while the latest ``fold_loads`` active loads have equal spans, and return all loads."""
        while True:
            candidates = get_active_loads(loads)[-self._fold_loads :]
            if (
                len(candidates) < self._fold_loads
                or len({load.span for load in candidates}) > 1
            ):
                return loads
            write = self._bulk_writer(self._latest(candidates))
            loads = [*loads, self.folder.commit_in_place_of(candidates, write)]

    def _as_changes(self, df: DataFrame) -> DataFrame:
        return self._conform(df).withColumn(_TOMBSTONE_COLUMN, F.lit(False))

    def _with_day(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(_DAY_PARTITION_COLUMN, utc_date(self._time_key))
            if self._time_key
            else df
        )

    def _writer(self, changes: DataFrame) -> Writer:
        if self._time_key is None:
            return lambda staging_dir: changes.write.parquet(staging_dir.uri)
        # Sort by time so that short lookbacks can use row group statistics to skip most of a day.
        sorted_df = self._with_day(changes).sortWithinPartitions(
            _DAY_PARTITION_COLUMN, self._time_key
        )
        return lambda staging_dir: sorted_df.write.parquet(
            staging_dir.uri, partitionBy=_DAY_PARTITION_COLUMN
        )

    def _bulk_writer(self, changes: DataFrame) -> Writer:
        return self._writer(
            repartition_by_day(changes, self._time_key) if self._time_key else changes
        )


def repartition_by_day(df: DataFrame, time_key: str = "window_start") -> DataFrame:
    """Rebalance a bulk load by UTC day, splitting large days across tasks.

    Otherwise every task of a highly parallel job would write a small file to every day partition.
    """
    return (
        df.withColumn(_DAY_PARTITION_COLUMN, utc_date(time_key))
        .hint("rebalance", _DAY_PARTITION_COLUMN)
        .drop(_DAY_PARTITION_COLUMN)
    )
