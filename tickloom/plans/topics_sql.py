"""DuckDB SQL equivalents of the topic plans, encoding and decoding records as hex strings."""

from tickloom.plans.ingest_sql import PAYLOAD_FIELDS, TRADE_COERCE
from tickloom.plans.inputs_sql import (
    TYPED_TRADES,
    is_finite_positive_sql,
    windowed_trades_sql,
)

# Schemas registered for the two trade topics, as (column, type) pairs in wire order.
_BASE_FIELDS = [
    ("event_type", "string"),
    ("event_time_ms", "long"),
    ("symbol", "string"),
    ("price_text", "string"),
    ("quantity_text", "string"),
    ("trade_time_ms", "long"),
]
_FIELDS_WITH_VENUE = [*_BASE_FIELDS, ("venue", "string")]
_FIELDS_WITH_TRADE_NO = [
    *_FIELDS_WITH_VENUE[1:3],
    ("trade_no", "long"),
    *_FIELDS_WITH_VENUE[3:],
]


def _encode_varint_sql(expr: str) -> str:
    zigzag = f"if({expr} >= 0, 2 * {expr}::HUGEINT, -2 * {expr}::HUGEINT - 1)"
    return f"""array_to_string([
        printf('%02X', (rest % 128 + if(rest > 127, 128, 0))::INT)
        FOR rest IN [{zigzag} >> 7 * i FOR i IN range(10) IF i = 0 OR {zigzag} >> 7 * i > 0]
    ], '')"""


def _encode_message_sql(schema_id: int, fields: list[tuple[str, str]]) -> str:
    encoded_fields = [
        (
            _encode_varint_sql(name)
            if field_type == "long"
            else f"{_encode_varint_sql(f'strlen({name})')} || hex({name})"
        )
        for name, field_type in fields
    ]
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name, _ in fields)
    return f"if({all_not_null}, '00{schema_id:08X}' || {' || '.join(encoded_fields)}, NULL)"


def _decode_messages_sql(messages_sql: str, fields: list[tuple[str, str]]) -> str:
    """Build SQL that decodes fields sequentially from ``rest``, dropping undecodable messages."""
    ctes = [
        f"step_0 AS (SELECT *, hex(message_value)[11:] AS rest FROM {messages_sql})"
    ]
    for step, (name, field_type) in enumerate(fields):
        payload_hex_length = "0" if field_type == "long" else "2 * number"
        value_expr = (
            "number::BIGINT"
            if field_type == "long"
            else "try(decode(unhex(tail[:2 * number::INT])))"
        )
        ctes.append(f"""step_{step + 1} AS MATERIALIZED (
            SELECT * EXCLUDE (rest, head, tail, zigzag, number),
                   {value_expr} AS {name}, tail[({payload_hex_length})::INT + 1:] AS rest
            FROM (
                SELECT *, if(zigzag % 2 = 0, zigzag // 2, -(zigzag + 1) // 2) AS number
                FROM (
                    SELECT *, rest[length(head) + 1:] AS tail, list_sum([
                        (('0x' || head[2 * i + 1:2 * i + 2])::INT % 128)::HUGEINT << 7 * i
                        FOR i IN range(length(head) // 2)]) AS zigzag
                    FROM (SELECT *, regexp_extract(rest, '^([89A-F].){{0,9}}[0-7].') AS head
                          FROM step_{step})
                )
            )
            WHERE head <> '' AND {payload_hex_length} BETWEEN 0 AND length(tail)
        )""")
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name, _ in fields)
    return f"(WITH {', '.join(ctes)} FROM step_{len(fields)} WHERE {all_not_null})"


def _margin_messages_sql(schema_id: int) -> str:
    header_filter = f"magic_byte = 0 AND schema_id = {schema_id}"
    return f"(FROM {_DEDUPLICATED_MESSAGES} WHERE topic = 'margin_trades' AND {header_filter})"


_MESSAGES_WITH_HEADERS = """(
    SELECT *, ('0x' || header[:2])::INT AS magic_byte, ('0x' || header[3:])::BIGINT AS schema_id
    FROM (SELECT *, if(octet_length(message_value) >= 5, hex(message_value)[:10], NULL) AS header
          FROM topic_messages)
)"""
_DEDUPLICATED_MESSAGES = f"(SELECT DISTINCT * FROM {_MESSAGES_WITH_HEADERS})"
_SPOT_MESSAGES = "(FROM topic_messages WHERE topic = 'spot_trades')"
_BASE_COLUMNS = ", ".join(name for name, _ in _BASE_FIELDS)
_LATEST_SCHEMA_COLUMNS = ", ".join(name for name, _ in _FIELDS_WITH_TRADE_NO)

SPOT_TRADES = _decode_messages_sql(
    f"(SELECT DISTINCT * FROM {_SPOT_MESSAGES})", _BASE_FIELDS
)
MARGIN_TRADES = f"""(
    SELECT *, -1 AS trade_no, '' AS venue FROM {_decode_messages_sql(_margin_messages_sql(7), _BASE_FIELDS)}
    UNION ALL BY NAME SELECT *, -1 AS trade_no FROM {_decode_messages_sql(_margin_messages_sql(8), _FIELDS_WITH_VENUE)}
    UNION ALL BY NAME FROM {_decode_messages_sql(_margin_messages_sql(300), _FIELDS_WITH_TRADE_NO)}
)"""

AVRO_ENCODE = f"SELECT arrival_id, {_encode_message_sql(7, _BASE_FIELDS)} AS value_hex FROM trades"

TOPIC_PUBLISH = f"""
SELECT symbol AS message_key, count(*) AS message_count,
       sum(length(value_hex) // 2)::BIGINT AS value_bytes, 1::BIGINT AS partition_count
FROM trades JOIN ({AVRO_ENCODE}) USING (arrival_id) WHERE value_hex IS NOT NULL GROUP BY symbol
"""

TOPIC_STREAM_SCAN = f"""
SELECT partition_id, log_offset, hex(message_key) AS key_hex, hex(message_value) AS value_hex
FROM {_SPOT_MESSAGES}
"""

STRUCT_FLATTEN = f"""
SELECT partition_id, log_offset, symbol IS NULL AS is_corrupt, {_BASE_COLUMNS}
FROM {_SPOT_MESSAGES} LEFT JOIN {SPOT_TRADES} USING (partition_id, log_offset)
"""

AVRO_DECODE = f"""
SELECT partition_id, log_offset, if(is_corrupt, NULL, json_object(
    'e', event_type, 'E', event_time_ms, 's', symbol,
    'p', price_text, 'q', quantity_text, 'T', trade_time_ms))::VARCHAR AS record_json
FROM ({STRUCT_FLATTEN})
"""

TOPIC_KEY_AUDIT = f"""
SELECT partition_id,
       CASE WHEN symbol IS NULL THEN 'unreadable' WHEN m.message_key IS NULL THEN 'no_key'
            WHEN m.message_key = encode(symbol) THEN 'by_symbol' ELSE 'other_key' END AS keying,
       count(DISTINCT log_offset) AS message_count,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM {_SPOT_MESSAGES} m LEFT JOIN {SPOT_TRADES} USING (partition_id, log_offset) GROUP BY ALL
"""

TOPIC_DECODE_TO_ARCHIVE = f"""
WITH trades AS (SELECT DISTINCT * FROM ({STRUCT_FLATTEN}))
SELECT * EXCLUDE (price_text, quantity_text, trade_time_ms) FROM {TYPED_TRADES}
"""

SCHEMA_EVOLUTION_READ = f"""
SELECT partition_id, log_offset,
       CASE WHEN m.magic_byte IS DISTINCT FROM 0 THEN 'bad_header'
            WHEN m.schema_id NOT IN (7, 8, 300) THEN 'unknown_schema'
            WHEN symbol IS NULL THEN 'corrupt' ELSE 'ok' END AS status,
       t.schema_id AS writer_schema_id, {_LATEST_SCHEMA_COLUMNS}
FROM {_DEDUPLICATED_MESSAGES} m LEFT JOIN {MARGIN_TRADES} t USING (partition_id, log_offset)
WHERE m.topic = 'margin_trades'
"""

TOPIC_SCHEMA_MIGRATE = f"""
SELECT partition_id, log_offset, schema_id AS old_schema_id, hex(message_key) AS key_hex,
       {_encode_message_sql(300, _FIELDS_WITH_TRADE_NO)} AS value_hex
FROM {MARGIN_TRADES}
"""

WIRE_HEADER_STRIP = f"""
SELECT topic, partition_id, log_offset, magic_byte, schema_id, hex(message_value)[11:] AS body_hex
FROM {_MESSAGES_WITH_HEADERS}
"""

WIRE_HEADER_AUDIT = f"""
SELECT topic, magic_byte, schema_id,
       CASE WHEN magic_byte IS NULL THEN 'no_header'
            WHEN magic_byte <> 0 THEN 'bad_magic'
            WHEN schema_id NOT IN (SELECT schema_id FROM schema_versions) THEN 'unknown_schema'
            WHEN schema_id NOT IN (
                SELECT schema_id FROM schema_versions WHERE subject = topic || '-value'
            ) THEN 'foreign_schema'
            ELSE 'ok' END AS status,
       count(*) AS message_count,
       sum(greatest(octet_length(message_value) - 5, 0))::BIGINT AS body_bytes
FROM {_DEDUPLICATED_MESSAGES} GROUP BY topic, magic_byte, schema_id
"""

_LATEST_SCHEMA_VERSIONS = """(
    SELECT subject[:-7] AS topic, version_no, schema_id, schema_text
    FROM schema_versions WHERE subject LIKE '%-value'
    QUALIFY version_no = max(version_no) OVER (PARTITION BY subject)
)"""

SCHEMA_LATEST = f"""
SELECT * FROM (SELECT DISTINCT topic FROM topic_messages) LEFT JOIN {_LATEST_SCHEMA_VERSIONS} USING (topic)
"""

SCHEMA_LATEST_ADOPTION = f"""
SELECT topic, version_no, v.schema_id,
       nullif(array_to_string(schema_text ->> '$.fields[*].name', ','), '') AS field_names,
       count(log_offset) AS message_count,
       count(*) FILTER (header = printf('00%08X', v.schema_id)) AS on_latest,
       max(appended_at) FILTER (header IS DISTINCT FROM printf('00%08X', v.schema_id))
           AS last_other_at
FROM {_LATEST_SCHEMA_VERSIONS} v LEFT JOIN {_DEDUPLICATED_MESSAGES} USING (topic) GROUP BY ALL
"""

TOPIC_OFFSET_GAPS = f"""
SELECT topic, partition_id, lag(log_offset) OVER w + 1 AS first_missing,
       log_offset - 1 AS last_missing, log_offset - first_missing AS missing_count,
       lag(appended_at) OVER w AS before_at, appended_at AS after_at
FROM {_DEDUPLICATED_MESSAGES} WINDOW w AS (PARTITION BY topic, partition_id ORDER BY log_offset)
QUALIFY missing_count > 0
"""

TOPIC_PARTITION_LOAD = f"""
WITH keys AS (
    SELECT topic, partition_id, hex(message_key) AS key, count(*) AS records,
           sum(coalesce(octet_length(message_value), 0)) AS bytes,
           count(*) OVER (PARTITION BY topic, message_key) AS homes
    FROM {_DEDUPLICATED_MESSAGES} GROUP BY topic, partition_id, message_key
), fetches AS (SELECT topic, partition_id, count(*) AS fetched FROM topic_messages GROUP BY ALL)
SELECT topic, partition_id, sum(records)::BIGINT AS message_count,
       fetched - message_count AS refetched_rows, sum(bytes)::BIGINT AS value_bytes,
       count(key) AS key_count, count(key) FILTER (homes > 1) AS split_keys,
       first(key ORDER BY records DESC, key) FILTER (key IS NOT NULL) AS top_key_hex,
       coalesce(max(records) FILTER (key IS NOT NULL), 0) AS top_key_count
FROM keys JOIN fetches USING (topic, partition_id) GROUP BY topic, partition_id, fetched
"""

OPTIONAL_FIELD_ROLLOUT = f"""
SELECT arrival_id AS frame_id, if(is_new, new_id, 7) AS writer_schema_id,
       printf('00%08X', writer_schema_id) || ({_encode_message_sql(0, _BASE_FIELDS)})[11:]
           || CASE WHEN NOT is_new THEN '' WHEN sent IS NULL THEN '00'
                   ELSE '02' || {_encode_varint_sql("strlen(sent)")} || hex(sent) END AS value_hex,
       symbol, price_text, quantity_text, trade_time_ms, if(is_new, sent, NULL) AS venue
FROM (SELECT *, received_at >= TIMESTAMPTZ '2024-05-15 01:00:00+00' AS is_new FROM ({TRADE_COERCE}))
LEFT JOIN (
    SELECT frame_id AS arrival_id, text AS sent FROM {PAYLOAD_FIELDS}
    WHERE name = 'venue' AND kind = 'VARCHAR'
) USING (arrival_id), (SELECT max(schema_id) + 1 AS new_id FROM schema_versions)
"""


def _valid_trades_sql(records_sql: str) -> str:
    return f"(FROM {windowed_trades_sql(records_sql)} WHERE {is_finite_positive_sql('price')} AND {is_finite_positive_sql('quantity')})"


MARGIN_SPOT_PREMIUM = f"""
WITH spot AS (
    FROM {_valid_trades_sql(SPOT_TRADES)} WHERE hex(message_value)[:10] IN ('0000000003', '0000000007')
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_time_ms ORDER BY partition_id DESC, log_offset DESC) = 1
)
SELECT m.partition_id, m.log_offset, m.symbol, m.trade_time_ms, m.price AS margin_price,
       s.price AS spot_price, m.trade_time_ms - s.trade_time_ms AS spot_age_ms,
       ((m.price - s.price) / s.price) * 100 AS premium_pct
FROM {_valid_trades_sql(MARGIN_TRADES)} m
ASOF LEFT JOIN spot s ON m.symbol = s.symbol AND m.trade_time_ms >= s.trade_time_ms
"""
