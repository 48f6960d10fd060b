"""DuckDB SQL equivalents of the ingest plans."""

from tickloom.plans.inputs_sql import DECIMAL

_PAYLOADS = """(
    WITH parsed AS (
        SELECT *, if(try(json_type(frame_text)) = 'OBJECT', frame_text, NULL)::JSON AS frame
        FROM raw_frames
    ), envelopes AS (
        SELECT frame_id, arg_max(m.type, m.id) AS kind, arg_max_null(m.value, m.id) AS data
        FROM parsed, json_each(frame) m WHERE m.key = 'data' GROUP BY frame_id
    )
    SELECT parsed.*, kind IS NOT NULL AS is_wrapped,
           CASE WHEN kind IS NULL THEN frame WHEN kind = 'OBJECT' THEN data END AS payload
    FROM parsed LEFT JOIN envelopes USING (frame_id)
)"""

PAYLOAD_FIELDS = f"""(
    SELECT frame_id, received_at, m.key AS name, m.type AS kind,
           coalesce(m.value ->> '$', 'None') AS text,
           if(regexp_full_match(text, ' *{DECIMAL} *'),
              try_cast(trunc(try_cast(trim(text) AS DECIMAL(38, 18))) AS BIGINT), NULL) AS number
    FROM {_PAYLOADS} p, json_each(p.payload) m
    QUALIFY row_number() OVER (PARTITION BY frame_id, m.key ORDER BY m.id DESC) = 1
)"""

VALIDATED_FRAMES = f"""(
    SELECT *, CASE WHEN payload IS NULL THEN 'not_object'
                   WHEN coalesce(present, 0) < 6 THEN 'missing_field'
                   WHEN event_time_ms IS NULL OR trade_time_ms IS NULL THEN 'bad_time'
                   ELSE 'accepted' END AS verdict
    FROM {_PAYLOADS} LEFT JOIN (
        SELECT frame_id, count(*) AS present,
               max(text) FILTER (name = 'e') AS event_type,
               max(number) FILTER (name = 'E') AS event_time_ms,
               max(text) FILTER (name = 's') AS symbol,
               max(text) FILTER (name = 'p') AS price_text,
               max(text) FILTER (name = 'q') AS quantity_text,
               max(number) FILTER (name = 'T') AS trade_time_ms
        FROM {PAYLOAD_FIELDS} WHERE name IN ('e', 'E', 's', 'p', 'q', 'T') GROUP BY frame_id
    ) USING (frame_id)
)"""

_TRADE_COLUMNS = (
    "event_type, event_time_ms, symbol, price_text, quantity_text, trade_time_ms"
)

TRADE_COERCE = f"""
SELECT frame_id AS arrival_id, received_at, {_TRADE_COLUMNS} FROM {VALIDATED_FRAMES}
WHERE verdict = 'accepted'
"""

CONTRACT_VALIDATE = f"""
SELECT frame_id, received_at, frame_text, verdict AS reason FROM {VALIDATED_FRAMES}
WHERE verdict <> 'accepted'
"""

FRAME_CONTRACT_VALIDATE = f"""
WITH checked AS {VALIDATED_FRAMES}
SELECT frame_id, verdict, {_TRADE_COLUMNS} FROM checked WHERE verdict = 'accepted'
UNION ALL BY NAME
SELECT frame_id, verdict FROM checked WHERE verdict <> 'accepted'
"""

FRAME_FIELD_DRIFT = f"""
SELECT name AS field_name, json_type, count(*) AS frame_count,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       name IN ('e', 's', 'p', 'q') AND json_type = 'string'
           OR name IN ('E', 'T') AND json_type = 'number' AS in_contract
FROM (
    SELECT *, CASE WHEN kind = 'VARCHAR' THEN 'string'
                   WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
                   ELSE 'number' END AS json_type
    FROM {PAYLOAD_FIELDS}
)
GROUP BY name, json_type
"""

FRAME_PARSE = f"SELECT frame_id, frame IS NOT NULL AS is_object FROM {_PAYLOADS}"

ENVELOPE_UNWRAP = f"""
SELECT frame_id, is_wrapped,
       if(payload IS NULL, NULL,
          coalesce(array_to_string(list_sort(list_distinct(json_keys(payload))), ','), '')
       ) AS payload_keys
FROM {_PAYLOADS}
"""

MESSAGE_KEY = (
    "SELECT arrival_id, hex(coalesce(symbol, 'unknown')) AS key_hex FROM trades"
)
