"""Parquet and Cassandra implementations of the bar table, keyed by (window_start, symbol)."""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.schemas import BAR, BAR_KEY
from tickloom.sources.storage import Location
from tickloom.sources.tables import KeyedTable

NAMESPACE = "market"
TABLE = "bars"


class BarTable(Protocol):
    """Storage interface required by the bar jobs."""

    def upsert(self, df: DataFrame, load_id: str | None = None) -> bool: ...

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame: ...

    def truncate(self) -> None: ...


def create_bar_table(
    warehouse: Location,
    namespace: str = NAMESPACE,
    name: str = TABLE,
    schema: StructType = BAR,
) -> KeyedTable:
    """Open a Parquet bar table, creating the table and its namespace if they do not exist."""
    return open_bar_table(warehouse / namespace / name, schema).create()


def open_bar_table(location: Location, schema: StructType = BAR) -> KeyedTable:
    return KeyedTable(location, schema, BAR_KEY, time_key="window_start")


@dataclass(frozen=True)
class CassandraBarTable:
    """Bar table in a Spark catalog backed by the Cassandra connector.

    Cassandra treats an insert as an upsert on the primary key, so loads are idempotent.
    """

    spark: SparkSession
    catalog: str
    namespace: str = NAMESPACE
    name: str = TABLE
    replication_factor: int = 1

    @property
    def identifier(self) -> str:
        return f"`{self.catalog}`.`{self.namespace}`.`{self.name}`"

    def create_statements(self) -> list[str]:
        columns = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in BAR
        )
        partition_key, clustering_key = BAR_KEY
        return [
            f"CREATE NAMESPACE IF NOT EXISTS `{self.catalog}`.`{self.namespace}` WITH DBPROPERTIES"
            f" (class = 'SimpleStrategy', replication_factor = '{self.replication_factor}')",
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({columns}) USING cassandra"
            f" PARTITIONED BY ({partition_key})"
            f" TBLPROPERTIES (clustering_key = '{clustering_key}.asc')",
        ]

    def create(self) -> "CassandraBarTable":
        for statement in self.create_statements():
            self.spark.sql(statement)
        return self

    def upsert(self, df: DataFrame, load_id: str | None = None) -> bool:
        to_table_rows(df).writeTo(self.identifier).append()
        return True

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        return from_table_rows(self.spark.table(self.identifier), start, end)

    def truncate(self) -> None:
        empty_df = self.spark.createDataFrame([], BAR)
        empty_df.writeTo(self.identifier).option("confirm.truncate", "true").overwrite(
            F.lit(True)
        )


def to_table_rows(bars_df: DataFrame) -> DataFrame:
    """Conform bars to the table schema. Nulls are written too, as upserts replace the whole row."""
    return bars_df.select(*BAR.names).to(BAR)


def from_table_rows(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter bars to [start, end] and restore column order, which Cassandra does not preserve."""
    bars_df = df.select(*BAR.names)
    if start is not None:
        bars_df = bars_df.filter(F.col("window_start") >= start)
    return bars_df if end is None else bars_df.filter(F.col("window_start") <= end)
