from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.rows import to_dataframe, make_bar, minute
from tickloom.schemas import ASSET, BAR, LONG, STRING, build_schema
from tickloom.session import temporary_settings
from tickloom.sources.bar_tables import (
    CassandraBarTable,
    create_bar_table,
    from_table_rows,
    to_table_rows,
)
from tickloom.sources.metadata import SharedMetadata
from tickloom.sources.storage import Location, materialize, scratch_scope
from tickloom.sources.tables import AppendTable, KeyedTable
from tickloom.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)

KEY_VALUE_SCHEMA = build_schema(key=STRING, value=LONG)


@pytest.fixture
def pairs(spark):
    return lambda **values: to_dataframe(
        spark, KEY_VALUE_SCHEMA, list(values.items())
    ).coalesce(1)


@pytest.fixture
def table(home):
    return KeyedTable(home / "pairs", KEY_VALUE_SCHEMA, ["key"], fold_loads=3).create()


def test_upsert_replaces_whole_row_and_is_idempotent_per_load_id(table, pairs):
    assert table.upsert(pairs(a=1, b=2), "first")
    snapshot_df = table.read()
    assert table.upsert(pairs(a=None), "second")
    assert not table.upsert(pairs(a=1, b=2), "first")
    assert table.upsert(pairs(), "empty")
    assert_same_rows(table.read(), [("a", None), ("b", 2)])
    assert_same_rows(table.read(before="second"), [("a", 1), ("b", 2)])
    assert_same_rows(snapshot_df, [("a", 1), ("b", 2)])


def test_compaction_preserves_deletes_and_load_ids(table, pairs):
    for step in range(3):
        table.upsert(pairs(a=step, b=step), f"load{step}")
    table.upsert(pairs(c=3), delete=pairs(a=0))
    for step in (4, 5):
        table.upsert(pairs(c=step))
    assert [load.span for load in table.folder.live()] == [3, 3]
    assert_same_rows(table.read(), [("b", 2), ("c", 5)])

    table.compact()
    assert not table.upsert(pairs(a=9), "load0")
    assert len(table.folder.live()) == 1
    assert_same_rows(table.read(), [("b", 2), ("c", 5)])


def test_writer_deletes_only_its_own_superseded_loads(table, pairs):
    table.upsert(pairs(a=0), "earlier")
    writer = KeyedTable(
        table.location, KEY_VALUE_SCHEMA, ["key"], fold_loads=3, retention=timedelta(0)
    )
    for step in range(1, 15):
        assert writer.upsert(pairs(b=step), f"batch{step}")
        assert not writer.upsert(pairs(b=-1), f"batch{step}")
        assert len(table.folder.loads()) <= 6
    assert table.folder.loads()[0].load_id == "earlier"
    assert_same_rows(table.read(), [("a", 0), ("b", 14)])


def test_read_since_labels_rows_with_change_type(table, pairs):
    table.replace(pairs(a=1, b=1))
    base_load_number = table.folder.newest_number()
    table.upsert(pairs(b=2, c=2))
    expected = [("a", 1, "kept"), ("b", 2, "replaced"), ("c", 2, "added")]
    assert_same_rows(table.read_since(base_load_number), expected)


def test_failed_write_leaves_table_unchanged(table, pairs):
    table.upsert(pairs(a=1))

    def write_then_fail(staging_dir: Location) -> None:
        pairs(a=2).write.parquet(staging_dir.uri)
        raise OSError("lost")

    with pytest.raises(OSError):
        table.folder.commit(write_then_fail, "retried")
    assert_same_rows(table.read(), [("a", 1)])
    assert table.upsert(pairs(a=3), "retried")


def test_writes_with_conflicting_load_numbers_both_commit(table, pairs, monkeypatch):
    monkeypatch.setattr("tickloom.sources.loads._newest", lambda loads: 0)
    table.upsert(pairs(a=1))
    table.upsert(pairs(b=2))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_truncate_preserves_schema(table, pairs):
    table.upsert(pairs(a=1))
    table.truncate()
    assert table.read().dtypes == pairs().dtypes and table.read().isEmpty()
    table.upsert(pairs(b=2))
    assert_same_rows(table.read(), [("b", 2)])


def test_schema_mismatch_and_missing_table_raise(table, home):
    table.create()
    with pytest.raises(ValueError):
        KeyedTable(table.location, ASSET, ["symbol"]).create()
    with pytest.raises(FileNotFoundError):
        AppendTable(home / "absent", KEY_VALUE_SCHEMA).read()


def test_time_range_read_is_inclusive_and_prunes_partitions(spark, home, capsys):
    table = create_bar_table(home)
    table.upsert(
        to_dataframe(
            spark, BAR, [make_bar("A", offset) for offset in (-1, 0, 30, 31, 3000)]
        )
    )
    in_range_df = table.read(minute(0), minute(30)).select("window_start")
    assert_same_rows(in_range_df, [(minute(0),), (minute(30),)])
    in_range_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(load_day" in capsys.readouterr().out


def test_multi_day_bulk_load_writes_few_files_per_partition(spark, home):
    table = create_bar_table(home)
    bars_df = to_dataframe(
        spark, BAR, [make_bar("A", 10 * n) for n in range(1440)]
    ).repartition(16)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        table.replace(bars_df)
    assert len(table.read().inputFiles()) <= 10 + 16
    assert_same_rows(table.read(), bars_df)


def test_append_or_reject_splits_rows_between_table_and_quarantine(home, pairs):
    valid_table = AppendTable(home / "kept", KEY_VALUE_SCHEMA).create()
    quarantine = AppendTable(home / "rejects", build_schema(key=STRING)).create()
    valid_table.append_or_reject(
        pairs(a=1, b=-1, c=None), quarantine, where=F.col("value") < 0
    )
    assert_same_rows(valid_table.read(), [("a", 1), ("c", None)])
    assert_same_rows(quarantine.read(), [("b",)])


def test_published_metadata_round_trips(spark, home):
    metadata = SharedMetadata(home)
    with pytest.raises(FileNotFoundError):
        metadata.read()
    metadata.publish(to_dataframe(spark, ASSET, [("OLD", "Old", "Gone")]))
    rows = [(" A ", 'Al, "pha"', None), ("007", "", "two\nlines"), ("é\\", "null", "#")]
    rows.append(tuple(ASSET.names))
    metadata.publish(to_dataframe(spark, ASSET, rows))
    assert_same_rows(metadata.read(), rows)


def test_directory_listing_handles_commas_and_spaces(spark, tmp_path):
    folder = Location(spark, str(tmp_path / "a, b"))
    assert folder.names() == []
    folder.make_folder()
    assert folder.names() == []
    for name in ("x,y", "load=1 2"):
        (folder / name).make_folder()
    assert folder.names() == ["load=1 2", "x,y"]


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark, pairs):
    with scratch_scope():
        path = Path(materialize(pairs(a=1)).inputFiles()[0].removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_existing_topic_keeps_its_partition_count(home):
    assert (
        FolderTopic(home, "trades", 3).partitions
        == FolderTopic(home, "trades", 5).partitions
    )


def test_connector_settings(spark):
    options = KafkaTopic(spark, "broker:9092", "trades").read_options(from_latest=True)
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "latest",
        "false",
    )
    for statement in CassandraBarTable(spark, "store").create_statements():
        assert "IF NOT EXISTS" in statement
        spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)


def test_messages_round_trip_through_kafka_records(spark):
    schema = "sequence_no long, message_key binary, message_value binary"
    messages_df = to_dataframe(
        spark, schema, [(2, b"A", b"second"), (1, None, b"first")]
    )
    records_df = to_kafka_records(messages_df.coalesce(1))
    assert records_df.dtypes == [("key", "binary"), ("value", "binary")]
    assert [tuple(row) for row in records_df.collect()] == [
        (None, b"first"),
        (b"A", b"second"),
    ]

    consumed_df = from_kafka_records(
        records_df.selectExpr("*", "'t' topic", "2 partition", "7L offset")
    )
    assert consumed_df.dtypes[:2] == [
        ("partition_id", "bigint"),
        ("log_offset", "bigint"),
    ]
    assert_same_rows(consumed_df, [(2, 7, None, b"first"), (2, 7, b"A", b"second")])


def test_bars_round_trip_through_database_rows(spark):
    bars_df = to_dataframe(
        spark, BAR, [make_bar("A", offset, None) for offset in range(4)]
    )
    reordered_df = bars_df.select(*sorted(BAR.names), F.lit(1).alias("trade_count"))
    assert to_table_rows(reordered_df).schema == BAR
    assert_same_rows(to_table_rows(reordered_df), bars_df)
    in_range_df = to_dataframe(
        spark, BAR, [make_bar("A", offset, None) for offset in (1, 2)]
    )
    assert_same_rows(from_table_rows(reordered_df, minute(1), minute(2)), in_range_df)
