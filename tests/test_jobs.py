"""Tests for batch jobs that write data. Each job must be idempotent."""

import pytest

from tests.comparison import assert_same_rows
from tests.rows import (
    START_MS,
    to_dataframe,
    make_bar,
    frame,
    minute,
    trade,
    make_trade_frame,
    encode_wire_value,
    write_datasets,
)
from tickloom.jobs import bar_table
from tickloom.jobs.frames import route_frames
from tickloom.jobs.metadata import publish_metadata
from tickloom.jobs.topics import archive_topic, migrate_topic
from tickloom.operators.revisions import summarize_job_runs
from tickloom.plans.bar_table import bar_table_compact
from tickloom.schemas import ASSET, BAR, BAR_UPDATE, FILE_LINE, FRAME, MESSAGE, TRADE
from tickloom.sources.bar_tables import create_bar_table
from tickloom.sources.metadata import SharedMetadata
from tickloom.sources.registry import build_trade_schema
from tickloom.sources.topics import FolderTopic

RECORD = ("trade", 1, "A", "2.5", "x", START_MS)


@pytest.fixture
def table(spark, home):
    table = create_bar_table(home)
    anomalous_bar = make_bar(
        "B",
        0,
        high_price=102.0,
        price_swing_pct=2.0,
        is_anomaly=True,
        asset_name="Gone",
    )
    table.upsert(to_dataframe(spark, BAR, [make_bar("A", 0), anomalous_bar]))
    return table


@pytest.fixture
def assets(spark):
    return to_dataframe(spark, ASSET, [("A", "Alpha", "Major")])


@pytest.fixture
def fetched(spark):
    # The last message value is deliberately corrupt.
    rows = [(1, 5, b"A", encode_wire_value(3, RECORD))] * 2 + [(2, 5, None, b"junk")]
    return to_dataframe(spark, MESSAGE, rows).drop("headers")


def test_backfill_upserts_bars(spark, table, assets):
    trades_df = to_dataframe(spark, TRADE, [trade("A", 1, "abc"), trade("A", 61, 7)])
    for _ in range(2):
        bar_table.backfill(table, trades_df, assets)
    assert_same_rows(
        table.read().select("window_start", "symbol", "average_price"),
        [(minute(0), "A", None), (minute(1), "A", 7.0), (minute(0), "B", 100.0)],
    )


def test_reflag_is_idempotent(table):
    assert_same_rows(bar_table.reflag(table, 2.0).select("symbol"), [("B",)])
    assert bar_table.reflag(table, 2.0).isEmpty()
    stored_df = table.read().select("symbol", "is_anomaly", "asset_name")
    assert_same_rows(stored_df, [("A", False, None), ("B", False, "Gone")])


def test_reenrich_is_idempotent(table, assets):
    assert bar_table.reenrich(table, assets).count() == 2
    assert bar_table.reenrich(table, assets).isEmpty()
    stored_df = table.read().select("symbol", "high_price", "asset_name")
    assert_same_rows(stored_df, [("A", 100.0, "Alpha"), ("B", 102.0, None)])


@pytest.mark.parametrize("loads", [1, 3])
def test_writes_apply_in_order_regardless_of_batching(spark, home, loads):
    writes = [
        make_bar("A", 0, float(n), write_id=n, batch_id=-n) for n in (40, 2, 7, 20)
    ]
    table = create_bar_table(home)
    for _ in range(2):
        bar_table.apply_writes(table, to_dataframe(spark, BAR_UPDATE, writes), loads)
    assert len(table.folder.loads()) == loads
    assert_same_rows(table.read().select("average_price"), [(40.0,)])


def test_writes_are_reapplied_after_truncation_or_log_change(spark, home):
    table = create_bar_table(home)

    def apply_log(*writes: tuple[int, str]) -> None:
        log = [
            make_bar(symbol, 0, float(write_id), write_id=write_id)
            for write_id, symbol in writes
        ]
        bar_table.apply_writes(table, to_dataframe(spark, BAR_UPDATE, log), loads=2)

    apply_log((0, "A"), (9, "A"))
    table.truncate()
    apply_log((0, "A"), (9, "A"))
    assert_same_rows(table.read().select("symbol", "average_price"), [("A", 9.0)])
    apply_log((0, "A"), (1, "B"), (9, "A"))
    assert_same_rows(
        table.read().select("symbol", "average_price"), [("A", 9.0), ("B", 1.0)]
    )


def test_compaction_includes_newly_appended_writes(spark, home, tmp_path):
    writes = [
        make_bar(symbol, 0, write_id=write_id) for write_id, symbol in enumerate("AAB")
    ]
    for count, expected in ((2, (2, 1)), (3, (3, 2))):
        data_dir = write_datasets(tmp_path / str(count), bar_updates=writes[:count])
        summary_df = bar_table_compact(spark, data_dir, home.uri)
        assert_same_rows(summary_df.select("writes_before", "bars_after"), [expected])


def test_downtime_spans_runs_without_writes(spark):
    writes = [
        make_bar("A", 0, run_no=run, batch_id=0, written_at=minute(run))
        for run in (2, 3, 5)
    ]
    runs_df = summarize_job_runs(to_dataframe(spark, BAR_UPDATE, writes))
    expected = [(2, None), (3, 60_000), (5, 120_000)]
    assert_same_rows(runs_df.select("run_no", "downtime_ms"), expected)


def test_compaction_rejects_duplicate_keys(spark, home):
    table = create_bar_table(home)
    table.upsert(to_dataframe(spark, BAR, [make_bar("A", 0)] * 2))
    with pytest.raises(ValueError):
        bar_table.compact(table)


def test_rollup_fully_overwrites_only_affected_hours(spark, home):
    initial_df = to_dataframe(
        spark, BAR, [make_bar("A", 0), make_bar("B", 1), make_bar("B", 60)]
    )
    bar_table.roll_up_hours(initial_df, home)
    hourly_table = bar_table.roll_up_hours(
        to_dataframe(spark, BAR, [make_bar("A", 0), make_bar("A", 5)]), home
    )
    stored_df = hourly_table.read().select("hour_start", "symbol", "bar_count")
    assert_same_rows(stored_df, [(minute(0), "A", 2), (minute(60), "B", 1)])


def test_frames_are_routed_exactly_once(spark, home):
    frames = [make_trade_frame("A", 0, 1), frame("{}"), make_trade_frame("A", 0, 1)]
    route_frames(to_dataframe(spark, FRAME, frames[:2]), home)
    tables = route_frames(to_dataframe(spark, FRAME, frames), home)
    assert tables.trades.read().count() == 2
    rejected_df = tables.quarantine.read().select("frame_text", "reason")
    assert_same_rows(rejected_df, [("{}", "missing_field")])


def test_messages_are_archived_exactly_once(fetched, home):
    archive_topic(fetched, build_trade_schema(3), home)
    archive = archive_topic(fetched, build_trade_schema(3), home)
    assert_same_rows(
        archive.trades.read(), [(1, 5, "trade", 1, "A", 2.5, None, minute(0))]
    )
    assert_same_rows(archive.quarantine.read(), [(2, 5, None, b"junk", "corrupt")])


def test_migration_is_idempotent_and_preserves_partition_and_offset(fetched, home):
    target = FolderTopic(home, "migrated")
    for _ in range(2):
        quarantine = migrate_topic(
            fetched, [build_trade_schema(3), build_trade_schema(7)], target, home
        )
    assert_same_rows(
        target.read().drop("headers"), [(1, 5, b"A", encode_wire_value(7, RECORD))]
    )
    assert_same_rows(quarantine.read(), [(2, 5, None, b"junk", "bad_header")])


def test_publish_metadata_reports_invalid_lines(spark, home):
    texts = [
        "symbol,asset_name,category",
        'A,"Al, pha",X,extra',
        "  ",
        ",Nameless",
        "A,,Y",
        " B",
    ]
    shared_metadata = SharedMetadata(home / "shared")
    lines_df = to_dataframe(spark, FILE_LINE, list(enumerate(texts)))
    problems_df = publish_metadata(lines_df, shared_metadata, home / "report").problems
    assert_same_rows(
        shared_metadata.read(), [("A", "Al, pha", "X"), (" B", None, None)]
    )
    expected = [
        (1, texts[1], "repeated_symbol", "A", 2),
        (3, texts[3], "no_symbol", None, 1),
    ]
    assert_same_rows(problems_df, expected)
