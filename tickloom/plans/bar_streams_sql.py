"""DuckDB reference queries for the final results of the streaming bar plans."""

from tickloom.plans.inputs_sql import (
    BAR_AGGREGATES,
    NOT_FUTURE_DATED,
    WINDOWED_TRADES,
    aggregate_bars_sql,
    enriched_bars_sql,
    floor_time_sql,
    windowed_trades_sql,
)
from tickloom.plans.topics_sql import SPOT_TRADES

_STOPPED_AT = "TIMESTAMPTZ '2024-05-15 00:23:20+00'"
_BATCH_HOUR = floor_time_sql("received_at", 3600)


def _batch_watermarks_sql(trades: str) -> str:
    """Build SQL for each hourly batch's state-eviction and late-event watermarks."""
    return f"""(
    SELECT batch_hour, row_number() OVER (ORDER BY batch_hour) - 1 AS batch_no,
           greatest(0, max(newest) OVER (ORDER BY batch_hour
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000) AS evicts_to,
           greatest(0, max(newest) OVER (ORDER BY batch_hour
               ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - 60000) AS refuses_to
    FROM (SELECT DISTINCT {_BATCH_HOUR} AS batch_hour FROM trades) LEFT JOIN (
        SELECT {_BATCH_HOUR} AS batch_hour, max(trade_time_ms) AS newest FROM {trades} GROUP BY ALL
    ) USING (batch_hour)
)"""


def _flag_late_trades_sql(trades: str) -> str:
    return f"""(
    SELECT *, epoch_ms(window_start) + 60000 AS ends, ends > refuses_to AS is_kept
    FROM {trades} JOIN {_batch_watermarks_sql(trades)} ON batch_hour = {_BATCH_HOUR}
)"""


def _counted_bars_sql(trades: str) -> str:
    return f"""
SELECT window_start, symbol, count(*) AS trade_count, {BAR_AGGREGATES} FROM {trades} GROUP BY ALL
"""


_WATERMARKED_TRADES = _flag_late_trades_sql(WINDOWED_TRADES)
_ACCEPTED_TRADES = f"(FROM {_WATERMARKED_TRADES} WHERE is_kept)"
_NON_FUTURE_TRADES = _flag_late_trades_sql(
    f"(FROM {WINDOWED_TRADES} WHERE {NOT_FUTURE_DATED})"
)

STREAM_TOPIC_TO_BAR_TABLE = f"SELECT * FROM {enriched_bars_sql(SPOT_TRADES)}"
STREAM_RESUME_AFTER_STOP = f"SELECT * FROM {enriched_bars_sql('trades')}"
RESET_AND_REBUILD_BAR_TABLE = STREAM_RESUME_AFTER_STOP
STREAM_TUMBLING_WINDOW = _counted_bars_sql(WINDOWED_TRADES)
STREAM_LATE_TRADE_BARS = _counted_bars_sql(_ACCEPTED_TRADES)
STREAM_FUTURE_TIME_GUARD = _counted_bars_sql(
    f"(FROM {_NON_FUTURE_TRADES} WHERE is_kept)"
)
STREAM_CLOSED_BARS = _counted_bars_sql(
    f"(FROM {_ACCEPTED_TRADES} QUALIFY ends <= max(trade_time_ms) OVER () - 60000)"
)
STREAM_DEDUP_BARS = _counted_bars_sql(
    windowed_trades_sql(
        "(SELECT DISTINCT * EXCLUDE (arrival_id, received_at) FROM trades)"
    )
)

STREAM_RELAUNCH_FROM_LATEST = f"""
WITH first_run AS (FROM {WINDOWED_TRADES} WHERE received_at < {_STOPPED_AT}),
     second_run AS (FROM {WINDOWED_TRADES} WHERE received_at >= {_STOPPED_AT} + INTERVAL 15 SECOND)
SELECT * EXCLUDE (trade_count) FROM (
    SELECT *, 1::BIGINT AS run_no FROM {aggregate_bars_sql("first_run")}
    UNION ALL SELECT *, 2 FROM {aggregate_bars_sql("second_run")}
)
QUALIFY run_no = max(run_no) OVER (PARTITION BY window_start, symbol)
"""

STREAM_BAR_CHANGELOG = f"""
WITH kept AS {_ACCEPTED_TRADES}
SELECT b.batch_hour, window_start, symbol, count(*) AS trade_count, {BAR_AGGREGATES}
FROM (SELECT DISTINCT batch_hour, window_start, symbol FROM kept) b
JOIN kept t USING (window_start, symbol) WHERE t.batch_hour <= b.batch_hour GROUP BY ALL
"""

STREAM_WATERMARK = f"""
SELECT batch_no, make_timestamptz(evicts_to * 1000) AS watermark FROM {_batch_watermarks_sql(WINDOWED_TRADES)}
"""

STREAM_BAR_STATE = f"""
WITH touches AS (SELECT DISTINCT batch_no, ends, symbol, is_kept FROM {_WATERMARKED_TRADES}), bars AS (
    SELECT ends, min(batch_no) AS opened FROM touches WHERE is_kept GROUP BY ends, symbol
), counts AS (
    SELECT batch_no,
           (SELECT count(*) FROM bars WHERE opened <= b.batch_no AND ends > evicts_to) AS held,
           (SELECT count(*) FROM bars WHERE opened <= b.batch_no AND ends <= evicts_to) AS gone,
           (SELECT count(*) FROM touches t WHERE t.batch_no = b.batch_no AND is_kept) AS updated,
           (SELECT count(*) FROM touches t WHERE t.batch_no = b.batch_no AND NOT is_kept) AS late
    FROM {_batch_watermarks_sql(WINDOWED_TRADES)} b
)
SELECT batch_no, held AS state_rows, updated AS updated_rows,
       gone - lag(gone, 1, 0) OVER (ORDER BY batch_no) AS evicted_rows, late AS late_drops
FROM counts
"""

STREAM_LATE_DATA = f"""
SELECT window_start, symbol, count(*) FILTER (is_kept) AS kept_trades,
       count(*) FILTER (NOT is_kept) AS dropped_trades
FROM {_WATERMARKED_TRADES} GROUP BY ALL HAVING dropped_trades > 0
"""

STREAM_UPDATE_MODE = f"""
SELECT window_start, symbol, count(*) AS emissions, min(trade_count) AS first_trade_count,
       max(trade_count) AS last_trade_count
FROM ({STREAM_BAR_CHANGELOG}) GROUP BY ALL
"""

STREAM_FOREACH_BATCH = f"""
SELECT batch_hour, count(DISTINCT (window_start, symbol)) AS bar_count,
       min(window_start) AS first_start, max(window_start) AS last_start
FROM {_ACCEPTED_TRADES} GROUP BY ALL
"""

STREAM_CHECKPOINT_RESUME = f"""
SELECT window_start, symbol, count(*) FILTER (received_at < {_STOPPED_AT}) AS trades_before,
       count(*) AS trades_after
FROM {WINDOWED_TRADES} GROUP BY ALL HAVING trades_before > 0 AND trades_after > trades_before
"""
