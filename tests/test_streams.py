"""Micro-batch tests for streaming jobs. Each batch restarts the job from its checkpoint."""

from datetime import timedelta
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from tests.rows import (
    START,
    START_MS,
    IN_MEMORY_STATE_CONFIG,
    StreamInputDirectory,
    to_dataframe,
    frame,
    minute,
    trade,
    make_trade_frame,
    write_datasets,
)
from tickloom.models import online, swing
from tickloom.operators.bars import COUNTED_BAR_SCHEMA
from tickloom.plans.bar_streams import stream_late_trade_bars
from tickloom.plans.live import stream_first_alert
from tickloom.schemas import ASSET, FRAME, TRADE
from tickloom.session import temporary_settings
from tickloom.sources.bar_tables import open_bar_table, create_bar_table
from tickloom.sources.tables import AppendTable, KeyedTable
from tickloom.streaming import alerts, bars, monitors, sessions, views
from tickloom.streaming.job import NO_EMPTY_BATCHES_CONF, StreamJob
from tickloom.streaming.learning import online_model_job
from tickloom.streaming.progress import BatchLog


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def table(home):
    return create_bar_table(home, schema=COUNTED_BAR_SCHEMA)


def feed(job: StreamJob, input_dir: StreamInputDirectory, *batches: list[dict]) -> None:
    """Run the job on each batch in order. Empty micro-batches run only in append mode."""
    job = job if job.mode == "append" else job.with_settings(NO_EMPTY_BATCHES_CONF)
    for batch in batches:
        input_dir.send(*batch)
        job.drain()


def crash_and_restart(job: StreamJob) -> None:
    """Simulate a crash between the last sink write and its checkpoint commit, then restart."""
    commits_dir = Path(job.checkpoint.uri) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    assert job.drain().recentProgress[0].batchId == last_batch_id


def read_bar_stats(table):
    return table.read().select("symbol", "window_start", "trade_count", "high_price")


def test_late_trades_are_aggregated_until_bar_closes(inbox, table, home):
    job = bars.build_counted_bar_job(inbox.stream(), table, home / "checkpoint")
    feed(
        job,
        inbox,
        [trade("A", 10, 100), trade("B", 200, 50)],
        [trade("A", 20, 102)],
        [trade("A", 30, 999), trade("A", 130, 101), trade("B", 210, 51)],
    )
    crash_and_restart(job)
    feed(job, inbox, [], [trade("B", 220, 52)])
    expected = [
        ("A", minute(0), 2, 102.0),
        ("A", minute(2), 1, 101.0),
        ("B", minute(3), 3, 52.0),
    ]
    assert_same_rows(read_bar_stats(table), expected)


def test_new_checkpoint_overwrites_rows_despite_reused_batch_ids(inbox, table, home):
    feed(
        bars.build_counted_bar_job(inbox.stream(), table, home / "one"),
        inbox,
        [trade("A", 0, 1)],
    )
    filtered_df = inbox.stream().filter("price_text = '2'")
    feed(
        bars.build_counted_bar_job(filtered_df, table, home / "two"),
        inbox,
        [trade("A", 1, 2)],
    )
    assert_same_rows(read_bar_stats(table), [("A", minute(0), 1, 2.0)])


def test_changelog_records_each_update_exactly_once(inbox, home):
    changelog = AppendTable(home / "changelog", bars.BAR_CHANGE).create()
    job = bars.build_changelog_job(inbox.stream(), changelog, home / "checkpoint")
    feed(job, inbox, [trade("A", 0, 1), trade("B", 0, 5)], [trade("A", 1, 2)])
    crash_and_restart(job)
    expected = [
        ("A", minute(0), 1, 1.0),
        ("A", minute(0), 2, 2.0),
        ("B", minute(0), 1, 5.0),
    ]
    assert_same_rows(read_bar_stats(changelog), expected)


def test_bars_are_appended_once_and_only_when_closed(inbox, home):
    sink = AppendTable(home / "closed", COUNTED_BAR_SCHEMA).create()
    job = bars.closed_bar_job(inbox.stream(), sink, home / "checkpoint")
    feed(job, inbox, [trade("A", 0, 1), trade("B", 119.999, 1)])
    assert sink.read().isEmpty()
    feed(job, inbox, [trade("A", 5, 2), trade("B", 120, 1)])
    crash_and_restart(job)
    assert_same_rows(read_bar_stats(sink), [("A", minute(0), 2, 2.0)])


def test_redelivered_trades_are_deduplicated(inbox, table, home):
    job = bars.build_deduplicated_bar_job(
        inbox.stream(), table, home / "checkpoint", lateness=None
    )
    trades = [trade("A", 0, "2.5"), trade("A", 0, "2.50"), trade("A", 0, None)]
    feed(job, inbox, trades * 2, [*trades, trade("A", 1, 3)])
    assert_same_rows(read_bar_stats(table), [("A", minute(0), 4, 3.0)])


def test_future_dated_trade_does_not_advance_watermark(inbox, table, home):
    quarantine = AppendTable(home / "future", TRADE).create()
    job, quarantine_job = bars.guarded_bar_jobs(
        inbox.stream(), table, quarantine, home / "checkpoints"
    )
    feed(job, inbox, [trade("B", 5000, 1, received_at=START)], [], [trade("A", 0, 2)])
    quarantine_job.drain()
    assert_same_rows(read_bar_stats(table), [("A", minute(0), 1, 2.0)])
    assert_same_rows(quarantine.read().select("symbol"), [("B",)])


def test_alert_fires_once_per_bar_on_first_threshold_crossing(inbox, home, either_size):
    alert_table = AppendTable(home / "alerts", alerts.FIRST_ALERT).create()
    job = alerts.build_first_alert_job(inbox.stream(), alert_table, home / "checkpoint")
    trades = [
        trade("A", 50 - n, price)
        for n, price in enumerate([100, 101, 101.5, 102, 110, 50])
    ]
    feed(job, inbox, trades[:2], trades[2:5])
    crash_and_restart(job)
    feed(job, inbox, trades[5:])
    trigger_fields = trades[3]["arrival_id"], trades[3]["received_at"]
    assert_same_rows(alert_table.read(), [(minute(0), "A", *trigger_fields, 4, 2.0)])


def test_late_trade_merges_two_sessions(inbox, home):
    table = sessions.create_session_table(home / "sessions")
    job = sessions.session_job(inbox.stream(), table, home / "checkpoint")
    feed(job, inbox, [trade("A", -60, 1), trade("A", 60, 3), trade("A", 120.001, 9)])
    assert table.read().count() == 3
    feed(job, inbox, [trade("A", 0, 2)])
    crash_and_restart(job)
    assert_same_rows(
        table.read().drop("filed_at"),
        [
            ("A", START_MS - 60_000, START_MS + 60_000, 3, 3.0, 3.0, 1.0),
            ("A", START_MS + 120_001, START_MS + 120_001, 1, 1.0, 9.0, 9.0),
        ],
    )


def test_late_trade_does_not_overwrite_latest_ticker_price(inbox, home):
    ticker_table = KeyedTable(
        home / "board", monitors.TICKER_SCHEMA, ["symbol"]
    ).create()
    job = monitors.ticker_job(inbox.stream(), ticker_table, home / "checkpoint")
    latest_trade = trade("A", 100, 5)
    feed(
        job,
        inbox,
        [latest_trade],
        [trade("A", 0, 9), trade("A", 900, 7, received_at=START)],
    )
    crash_and_restart(job)
    latest_fields = 5.0, latest_trade["trade_time_ms"], latest_trade["arrival_id"]
    assert_same_rows(ticker_table.read(), [("A", *latest_fields, 2, 2.0, 9.0, 5.0)])


def test_ingest_alarm_fires_only_above_ten_percent_reject_rate(spark, tmp_path, home):
    inbox = StreamInputDirectory(spark, tmp_path / "frames", FRAME)
    table = KeyedTable(
        home / "health", monitors.INGEST_HEALTH_SCHEMA, ["minute_start"]
    ).create()
    job = monitors.ingest_health_job(inbox.stream(), table, home / "checkpoint")
    feed(job, inbox, [make_trade_frame("A", 0, 1)] * 9 + [frame(None)])
    assert_same_rows(table.read(), [(START, 10, 9, 1, 0, 0, False)])
    feed(job, inbox, [frame("{}")])
    assert_same_rows(table.read(), [(START, 11, 9, 1, 1, 0, True)])


def test_streaming_sql_runs_and_drops_temp_views(spark, inbox, home, either_size):
    statement = "SELECT category, count(*) n FROM trades JOIN metadata USING (symbol) GROUP BY 1;"
    assets_df = to_dataframe(spark, ASSET, [("A", "Alpha", "Major")] * 2)
    view_dfs = views.build_streaming_views(
        inbox.stream(), assets_df, to_dataframe(spark, TRADE, [trade("A", 0, 1)])
    )
    job, table = views.sql_job(
        statement, ["category"], view_dfs, home / "result", home / "checkpoint"
    )
    feed(job, inbox, [trade("A", 0, 1)], [trade("A", 1, 1), trade("B", 1, 1)])
    assert_same_rows(table.read(), [("Major", 2)])
    assert not spark.catalog.tableExists("trades")


def test_sql_preserves_hints_and_restores_shadowed_views(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.range(7).createTempView("many")
    view_dfs = {"many": session.range(100), "few": session.range(2).hint("broadcast")}
    joined_df = views.run_sql_with_views(
        session, "SELECT * FROM many JOIN few USING (id)", **view_dfs
    )
    joined_df.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    assert (joined_df.count(), session.table("many").count()) == (2, 7)


def test_online_scores_are_independent_of_batching_and_restarts(spark, inbox, home):
    model = KeyedTable(home / "model", online.MODEL_SCHEMA, ["symbol"]).create()
    scores = AppendTable(home / "scores", online.SCORE_SCHEMA).create()
    job = online_model_job(
        inbox.stream(), model, scores, home / "checkpoint", timedelta(0)
    )
    swings = [0.1] * 30 + [1.2]
    trades = [
        trade("A", 60 * n, p)
        for n, swing in enumerate(swings)
        for p in (100, 100 + swing)
    ]
    feed(job, inbox, trades[:20])
    crash_and_restart(job)
    feed(job, inbox, [*trades[20:], trade("B", 6000, 1)])

    closed_bars = [(minute(n), "A", 2, swing) for n, swing in enumerate(swings)]
    expected_df = online.score_prequential(
        to_dataframe(spark, online.SCORE_SCHEMA[:4], closed_bars),
        to_dataframe(spark, online.MODEL_SCHEMA, []),
    )
    assert_same_rows(scores.read(), expected_df)
    outliers_df = (
        scores.read().filter("is_outlier").select("window_start", "bars_learned")
    )
    assert_same_rows(outliers_df, [(minute(30), 30)])


@pytest.mark.parametrize(
    "settings, store", [({}, "RocksDB"), (IN_MEMORY_STATE_CONFIG, "HDFSBacked")]
)
def test_state_store_defaults_to_rocksdb_unless_overridden(
    spark, inbox, table, home, settings, store
):
    job = bars.build_counted_bar_job(inbox.stream(), table, home / "checkpoint")
    with temporary_settings(spark, settings):
        feed(job, inbox, [trade("A", 0, 1)])
    assert (
        f"{store}StateStoreProvider"
        in (Path(job.checkpoint.uri) / "offsets" / "0").read_text()
    )


def test_drained_job_retains_state_only_for_open_windows(inbox, table, home):
    inbox.send(*(trade("A", second, 1) for second in range(0, 600, 30)))
    query = bars.build_deduplicated_bar_job(
        inbox.stream(), table, home / "checkpoint"
    ).drain()
    assert sorted(
        state.numRowsTotal for state in query.lastProgress.stateOperators
    ) == [2, 4]
    assert table.read().count() == 10 and len(table.folder.loads()) == 1


def test_late_drop_counts_are_logged_and_reruns_are_incremental(spark, tmp_path, home):
    trades = [trade("A", hour * 3600, 1) for hour in range(3)]
    trades.append(trade("late", -600, 1, received_at=minute(121)))
    stream_late_trade_bars(
        spark, write_datasets(tmp_path / "one", trades=trades), home.uri
    )
    late_drops_df = BatchLog(home).read().select("batch_no", "late_drops")
    assert_same_rows(late_drops_df, [(0, 0), (1, 0), (2, 1)])

    updated_dir = write_datasets(
        tmp_path / "two", trades=[*trades, trade("A", 7201, 2)]
    )
    bars_df = stream_late_trade_bars(spark, updated_dir, home.uri).select(
        "window_start", "trade_count"
    )
    assert_same_rows(bars_df, [(minute(0), 1), (minute(60), 1), (minute(120), 2)])


def test_sliding_alerts_are_updated_across_batches_and_restarts(inbox, home):
    table = open_bar_table(home / "alerts", alerts.SLIDING_ALERT).create()
    job = alerts.build_sliding_alert_job(
        inbox.stream(), table, home / "state", timedelta(seconds=30)
    )
    feed(job, inbox, [trade("A", 50, 100)], [trade("A", 70, 102)])
    assert_same_rows(table.read(), [(minute(0.5), "A", 2, 102.0, 100.0, 2.0)])
    crash_and_restart(job)
    feed(job, inbox, [trade("A", 55, 110)])
    expected = [
        (minute(0), "A", 2, 110.0, 100.0, 10.0),
        (minute(0.5), "A", 3, 110.0, 100.0, 10.0),
    ]
    assert_same_rows(table.read(), expected)


def test_adaptive_alerts_are_updated_across_batches_and_restarts(
    spark, inbox, home, either_size
):
    thresholds = KeyedTable(
        home / "thresholds", swing.THRESHOLD_SCHEMA, ["symbol"]
    ).create()
    thresholds.replace(to_dataframe(spark, swing.THRESHOLD_SCHEMA, [("calm", 0.5)]))
    table = open_bar_table(home / "alerts", alerts.ADAPTIVE_ALERT).create()
    job = alerts.build_adaptive_alert_job(
        inbox.stream(), thresholds, table, home / "checkpoint"
    )
    feed(
        job,
        inbox,
        [trade(symbol, 0, price) for symbol in ("calm", "new") for price in (100, 101)],
    )
    assert_same_rows(table.read(), [(minute(0), "calm", 1.0, 0.5, True)])
    crash_and_restart(job)
    feed(job, inbox, [trade("calm", 1, 103), trade("new", 1, 102)])
    expected = [
        (minute(0), "calm", 3.0, 0.5, True),
        (minute(0), "new", 2.0, 1.5, False),
    ]
    assert_same_rows(table.read(), expected)


def test_first_alerts_are_independent_of_batch_boundaries(spark, tmp_path, home):
    trades = [
        trade("A", 50 - n, price)
        for n, price in enumerate([100, 101, 101.5, 102, 110, 50])
    ]
    data_dir = write_datasets(tmp_path / "data", trades=trades[::-1])
    alerts_df = stream_first_alert(spark, data_dir, batch_trades=2, home=home.uri)
    assert_same_rows(
        alerts_df.select("arrival_id", "trades_seen"), [(trades[3]["arrival_id"], 4)]
    )
    assert BatchLog(home).read().count() == 3


def test_very_late_trade_does_not_scan_unrelated_session_partitions(inbox, home):
    table = sessions.create_session_table(home / "sessions")
    job = sessions.session_job(inbox.stream(), table, home / "checkpoint")
    feed(job, inbox, [trade("A", 0, 1)])
    backups = {
        path: path.read_bytes() for path in Path(table.location.uri).rglob("*.parquet")
    }
    for path in backups:
        path.write_bytes(b"made unreadable for the test")
    feed(job, inbox, [trade("A", 0, 1, trade_time_ms=5), trade("A", 3 * 86_400, 1)])
    for path, content in backups.items():
        path.write_bytes(content)
    assert table.read().count() == 3


def test_late_trade_merges_into_middle_of_multi_day_session(inbox, home):
    table = sessions.create_session_table(home / "sessions")
    day_seconds = 86_400
    job = sessions.session_job(
        inbox.stream(), table, home / "checkpoint", timedelta(hours=12)
    )
    feed(
        job,
        inbox,
        [trade("A", n * day_seconds / 2, 1) for n in range(15)],
        [trade("A", 4 * day_seconds, 2)],
    )
    merged_session = "A", START_MS, START_MS + 7000 * day_seconds, 16, 16.0, 2.0, 1.0
    assert_same_rows(table.read().drop("filed_at"), [merged_session])
