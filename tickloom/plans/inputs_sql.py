"""DuckDB fragments shared by the other SQL modules. Each relation is a parenthesised subquery."""

SWING_PCT = "((high_price - low_price) / nullif(low_price, 0)) * 100"
BAR_AGGREGATES = """avg(price) AS average_price, sum(quantity) AS total_volume,
    max(price) AS high_price, min(price) AS low_price"""
IS_VALID_TRADE_TIME = "trade_time_ms BETWEEN 0 AND 4102444799999"
DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def floor_time_sql(column: str, seconds: int | str) -> str:
    time_us = f"epoch_us({column})"
    interval_us = f"(({seconds})::BIGINT * 1000000)"
    return f"make_timestamptz({time_us} - ({time_us} % {interval_us} + {interval_us}) % {interval_us})"


def is_finite_positive_sql(column: str) -> str:
    return f"(isfinite({column}) AND {column} > 0)"


def _parse_amount_sql(column: str) -> str:
    pattern = f" *({DECIMAL}|[+-]?Infinity|NaN) *"
    return f"if(regexp_full_match({column}, '{pattern}'), try_cast(trim({column}) AS DOUBLE), NULL)"


def deduplicate_assets_sql(relation: str) -> str:
    return f"""(
    SELECT symbol, asset_name, category, count(*) OVER (PARTITION BY symbol) AS row_count
    FROM {relation} WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol ORDER BY asset_name NULLS LAST, category NULLS LAST) = 1
)"""


def aggregate_bars_sql(trades: str) -> str:
    return f"""(
    SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, symbol, {BAR_AGGREGATES},
           {SWING_PCT} AS price_swing_pct, coalesce(price_swing_pct > 1.5, false) AS is_anomaly,
           count(*) AS trade_count
    FROM {trades} GROUP BY window_start, symbol
)"""


def windowed_trades_sql(records: str) -> str:
    return f"""(
    SELECT *, {_parse_amount_sql("price_text")} AS price, {_parse_amount_sql("quantity_text")} AS quantity,
           to_timestamp(trade_time_ms // 60000 * 60) AS window_start
    FROM {records} WHERE symbol IS NOT NULL AND {IS_VALID_TRADE_TIME}
)"""


def enriched_bars_sql(records: str) -> str:
    return f"""(
    SELECT * EXCLUDE (trade_count, row_count)
    FROM {aggregate_bars_sql(windowed_trades_sql(records))} LEFT JOIN {deduplicate_assets_sql("assets")} USING (symbol)
)"""


TYPED_TRADES = f"""(
    SELECT *, {_parse_amount_sql("price_text")} AS price, {_parse_amount_sql("quantity_text")} AS quantity,
           make_timestamptz(if({IS_VALID_TRADE_TIME}, trade_time_ms, NULL) * 1000) AS trade_timestamp
    FROM trades
)"""
WINDOWED_TRADES = windowed_trades_sql("trades")
VALID_TRADES = f"(FROM {WINDOWED_TRADES} WHERE {is_finite_positive_sql('price')} AND {is_finite_positive_sql('quantity')})"
NOT_FUTURE_DATED = "trade_time_ms::HUGEINT * 1000 <= epoch_us(received_at) + 60000000"
DEDUPLICATED_ASSETS = deduplicate_assets_sql("assets")
STORED_BARS = """(
    SELECT * EXCLUDE (write_id, written_at, run_no, batch_id) FROM bar_updates
    QUALIFY row_number() OVER (PARTITION BY window_start, symbol ORDER BY write_id DESC) = 1
)"""
RETURNS = f"""(
    WITH levels AS (
        SELECT symbol, trade_time_ms // 900000 AS bucket,
               list_sort(list(price))[(count(*) + 1) // 2] AS level
        FROM {VALID_TRADES} GROUP BY ALL
    )
    SELECT b.symbol, b.bucket, ln(b.level / a.level) AS move
    FROM levels a JOIN levels b ON a.symbol = b.symbol AND a.bucket + 1 = b.bucket
    QUALIFY count(*) OVER (PARTITION BY b.symbol) >= 15
)"""
