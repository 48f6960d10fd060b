"""Live alert, ticker and monitoring plans, each run over the archive as a stream."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import online, swing
from tickloom.plans.inputs import (
    STOPPED_AT,
    read_bar_inputs,
    stored_bars,
    read_trade_records,
    read_trade_stream,
    resolve_workspace,
)
from tickloom.sources.bar_tables import open_bar_table
from tickloom.sources.datasets import read_dataset, stream_dataset
from tickloom.sources.tables import AppendTable, KeyedTable
from tickloom.streaming import alerts, monitors, sessions, views
from tickloom.streaming.learning import online_model_job
from tickloom.streaming.replay import Replay

BATCH_TRADES = 5_000_000_000
CATEGORY_ACTIVITY = """
SELECT window.start AS window_start, category, count(*) AS trade_count,
       count_if(is_unlisted) AS unlisted_trades, sum(amount) AS turnover,
       max(amount) AS largest_trade
FROM (
    SELECT trade_timestamp, price * quantity AS amount, m.symbol IS NULL AS is_unlisted,
           coalesce(category, 'unknown') AS category
    FROM trades t LEFT JOIN salted_metadata m ON t.symbol = m.symbol AND t.salt = m.salt
)
GROUP BY window(trade_timestamp, '5 minutes'), category
"""


def stream_sql_over_views(
    spark: SparkSession,
    data_dir: str,
    statement: str = CATEGORY_ACTIVITY,
    key: Sequence[str] = ("window_start", "category"),
    home: str | None = None,
) -> DataFrame:
    """Run SQL over the live ``trades`` and ``metadata`` views (default: activity per category).

    The streaming result is upserted by its key columns, so a new live report needs only a SQL
    statement rather than a new job.
    """
    workspace = resolve_workspace(spark, home)
    trades = read_trade_stream(spark, data_dir)
    assets = read_dataset(spark, data_dir, "assets")
    streaming_views = views.build_streaming_views(
        trades, assets, read_trade_records(spark, data_dir), lateness=None
    )
    job, table = views.sql_job(
        statement, key, streaming_views, workspace / "result", workspace / "checkpoint"
    )
    job.drain()
    return table.read()


def stream_sliding_swing_alerts(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Detect price swings in one-minute windows that slide every 15 seconds.

    A move across a minute boundary is split between two tumbling windows and may flag neither.
    Returns one row per window and symbol above the threshold.
    """
    workspace = resolve_workspace(spark, home)
    table = open_bar_table(workspace / "alerts", alerts.SLIDING_ALERT).create()
    trades = read_trade_stream(spark, data_dir)
    checkpoint = workspace / "checkpoint"
    alerts.build_sliding_alert_job(trades, table, checkpoint, lateness=None).drain()
    return table.read()


def stream_first_alert(
    spark: SparkSession,
    data_dir: str,
    batch_trades: int = BATCH_TRADES,
    home: str | None = None,
) -> DataFrame:
    """Emit one alert per anomalous bar, on the first trade that breaches the swing threshold.

    The alert fires without waiting for the window to close, and later trades or restarts never
    duplicate it. The archive is replayed in batches by arrival, so a failure reruns only one batch.
    """
    workspace = resolve_workspace(spark, home)
    alert_table = AppendTable(workspace / "alerts", alerts.FIRST_ALERT).create()
    replay = Replay.in_arrival_order(
        read_bar_inputs(spark, data_dir), workspace, batch_trades
    )
    replay.play(
        alerts.build_first_alert_job(
            replay.stream(), alert_table, workspace / "checkpoint"
        )
    )
    return alert_table.read()


def stream_adaptive_alerts(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Fit and save per-symbol thresholds from stored bars, then use them for streaming alerts.

    A global threshold over-alerts on volatile symbols and misses stable ones. The fitted threshold
    is the 95th percentile of a symbol's swings; symbols with too little history use the default.
    """
    workspace = resolve_workspace(spark, home)
    thresholds = KeyedTable(
        workspace / "thresholds", swing.THRESHOLD_SCHEMA, ["symbol"]
    ).create()
    thresholds.replace(swing.fit_thresholds(stored_bars(spark, data_dir)))
    table = open_bar_table(workspace / "alerts", alerts.ADAPTIVE_ALERT).create()
    trades = read_trade_stream(spark, data_dir)
    checkpoint = workspace / "checkpoint"
    job = alerts.build_adaptive_alert_job(
        trades, thresholds, table, checkpoint, lateness=None
    )
    job.drain()
    return table.read()


def stream_ticker_board(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Track each symbol's latest price and running totals.

    The table has one row per symbol. The latest price is chosen by trade time, and neither late
    nor future-dated trades can overwrite it with an incorrect value.
    """
    workspace = resolve_workspace(spark, home)
    ticker_table = KeyedTable(
        workspace / "board", monitors.TICKER_SCHEMA, ["symbol"]
    ).create()
    trades = read_trade_stream(spark, data_dir)
    monitors.ticker_job(trades, ticker_table, workspace / "checkpoint").drain()
    return ticker_table.read()


def stream_trading_sessions(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Sessionize each symbol's trades, splitting on gaps longer than one minute.

    For thinly traded symbols, sessions are more informative than sparse minute bars. When a late
    trade bridges two sessions, the table keeps only the merged session.
    """
    workspace = resolve_workspace(spark, home)
    table = sessions.create_session_table(workspace / "sessions")
    trades = read_trade_stream(spark, data_dir)
    sessions.session_job(trades, table, workspace / "checkpoint").drain()
    return table.read().drop("filed_at")


def stream_ingest_health(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Count accepted and rejected frames per minute, flagging rejection rates above 10%.

    The producer does not fail on invalid frames, so this table is how a broken feed is detected.
    """
    workspace = resolve_workspace(spark, home)
    table = KeyedTable(
        workspace / "health", monitors.INGEST_HEALTH_SCHEMA, ["minute_start"]
    ).create()
    frames = stream_dataset(spark, data_dir, "raw_frames")
    checkpoint = workspace / "checkpoint"
    monitors.ingest_health_job(frames, table, checkpoint, lateness=None).drain()
    return table.read()


def stream_online_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    stopped_at: datetime = STOPPED_AT,
    home: str | None = None,
) -> DataFrame:
    """Score each closed bar before training on it, restarting the stream at ``stopped_at``.

    Returns one row per closed bar, with the expected swing for its symbol and trade count and how
    far the actual swing exceeds it. Scoring precedes training, so every score is out of sample.
    """
    workspace = resolve_workspace(spark, home)
    model_table = KeyedTable(
        workspace / "model", online.MODEL_SCHEMA, ["symbol"]
    ).create()
    score_table = AppendTable(workspace / "scores", online.SCORE_SCHEMA).create()
    replay = Replay.cut_at(read_bar_inputs(spark, data_dir), workspace, [stopped_at])
    job = online_model_job(
        replay.stream(), model_table, score_table, workspace / "checkpoint"
    )
    replay.drain(job, through=0)
    replay.drain(job, through=1)
    return score_table.read()
