"""Move trades between topics and archives, quarantining unreadable records."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import all_of
from tickloom.functions.record_schema import RecordSchema
from tickloom.operators.messages import (
    STATUS_OK,
    decode_messages,
    migrate_messages,
    build_trade_messages,
)
from tickloom.operators.trades import cast_trades
from tickloom.schemas import (
    ARCHIVED_TRADE,
    MESSAGE_POSITION,
    TRADE,
    TRADE_RECORD,
    UNREADABLE_MESSAGE,
)
from tickloom.sources.storage import Location
from tickloom.sources.tables import AppendTable
from tickloom.sources.topics import FolderTopic

OLD_SCHEMA_HEADER = "old_schema_id"


class Archive(NamedTuple):
    trades: AppendTable
    quarantine: AppendTable

    def records(self) -> DataFrame:
        """Return each message's position and ``is_corrupt`` flag, with trade columns if valid."""
        trades = self.trades.read()
        fields = trades.drop(*MESSAGE_POSITION).columns
        valid = trades.select(
            *MESSAGE_POSITION, F.lit(False).alias("is_corrupt"), *fields
        )
        corrupt = self.quarantine.read().select(
            *MESSAGE_POSITION, F.lit(True).alias("is_corrupt")
        )
        return valid.unionByName(corrupt, allowMissingColumns=True)


def archive_topic(
    messages: DataFrame, schema: RecordSchema, output_dir: Location
) -> Archive:
    """Archive new messages as typed trades, quarantining corrupt ones with their raw bytes."""
    trades = AppendTable(output_dir / "archived_trades", ARCHIVED_TRADE).create()
    quarantine = AppendTable(
        output_dir / "corrupt_messages", UNREADABLE_MESSAGE
    ).create()
    decoded = cast_trades(
        decode_messages(_get_new_messages(messages, trades, quarantine), schema)
    )
    decoded = decoded.withColumn("reason", F.lit("corrupt"))
    trades.append_or_reject(decoded, quarantine, where=F.col("is_corrupt"))
    return Archive(trades, quarantine)


def migrate_topic(
    messages: DataFrame,
    schemas: Sequence[RecordSchema],
    target: FolderTopic,
    output_dir: Location,
) -> AppendTable:
    """Copy messages to another topic using the latest schema and return the quarantine table.

    Keys, partitions and offsets are preserved, and a header records the original schema id.
    """
    log = target.log
    quarantine = AppendTable(
        output_dir / "unreadable_messages", UNREADABLE_MESSAGE, log.partition_by
    )
    headers = F.create_map(
        F.lit(OLD_SCHEMA_HEADER), F.col("writer_schema_id").cast("string")
    )
    migrated = migrate_messages(
        _get_new_messages(messages, log, quarantine.create()), schemas
    )
    migrated = migrated.withColumns({"headers": headers, "reason": F.col("status")})
    log.append_or_reject(migrated, quarantine, where=F.col("status") != STATUS_OK)
    return quarantine


def republish_trades(
    trades: DataFrame, schema: RecordSchema, topic: FolderTopic, output_dir: Location
) -> AppendTable:
    """Publish archived trades using arrival ids as offsets and return the quarantine table.

    Record fields are non-nullable, so trades with nulls are quarantined. Nothing else is validated.
    """
    is_complete = all_of(map(F.isnotnull, TRADE_RECORD.names))
    quarantine = AppendTable(output_dir / "incomplete_trades", TRADE).create()
    quarantine.append(quarantine.absent(trades.filter(~is_complete), ["arrival_id"]))
    complete = trades.filter(is_complete).withColumn("log_offset", F.col("arrival_id"))
    topic.publish(
        build_trade_messages(topic.log.absent(complete, ["log_offset"]), schema)
    )
    return quarantine


def _get_new_messages(messages: DataFrame, *tables: AppendTable) -> DataFrame:
    """Deduplicate messages and exclude those already present in any of the tables."""
    messages = messages.distinct()
    for table in tables:
        messages = table.absent(messages, MESSAGE_POSITION)
    return messages
