"""DuckDB SQL equivalents of the metadata plans."""

from tickloom.plans.inputs_sql import DEDUPLICATED_ASSETS, deduplicate_assets_sql

_CSV_FIELD_PATTERN = '(?:"([^"]*)"|([^,]*))'

PARSED_LINES = f"""(
    SELECT nullif(concat(f.a, f.b), '') AS symbol, nullif(concat(f.c, f.d), '') AS asset_name,
           nullif(concat(f.e, f.f), '') AS category
    FROM (
        SELECT regexp_extract(line_text, '^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})?(?:,{_CSV_FIELD_PATTERN})?',
                              ['a', 'b', 'c', 'd', 'e', 'f']) AS f
        FROM asset_file_lines
        WHERE ltrim(line_text, ' ') <> '' AND line_text <> 'symbol,asset_name,category'
    )
)"""

METADATA_PUBLISH = "SELECT * FROM assets"

PUBLISH_ASSET_METADATA = f"""
SELECT symbol, asset_name, category, row_count AS line_count FROM {deduplicate_assets_sql(PARSED_LINES)}
"""

ASSET_METADATA_CHANGES = f"""
SELECT symbol, CASE WHEN o.row_count IS NULL THEN 'added' WHEN n.row_count IS NULL THEN 'removed'
                    ELSE 'changed' END AS change,
       o.asset_name AS old_name, o.category AS old_category,
       n.asset_name AS new_name, n.category AS new_category, coalesce(bars, 0) AS stored_bars
FROM {DEDUPLICATED_ASSETS} o FULL JOIN {deduplicate_assets_sql(PARSED_LINES)} n USING (symbol)
LEFT JOIN (SELECT symbol, count(DISTINCT window_start) AS bars FROM bar_updates GROUP BY ALL)
    USING (symbol)
WHERE change <> 'changed' OR old_name IS DISTINCT FROM new_name
    OR old_category IS DISTINCT FROM new_category
"""

METADATA_COVERAGE = """
SELECT *, CASE WHEN asset_rows = 0 THEN 'unlisted' WHEN asset_rows > 1 THEN 'repeated'
               WHEN trade_count = 0 THEN 'untraded' ELSE 'ok' END AS status,
       (SELECT min(a.symbol) FROM assets a
        WHERE asset_rows = 0 AND upper(trim(a.symbol, ' ')) = upper(trim(s.symbol, ' '))
       ) AS suggested_symbol
FROM (
    SELECT symbol, count(*) FILTER (is_trade) AS trade_count,
           count(*) FILTER (NOT is_trade) AS asset_rows
    FROM (SELECT symbol, true AS is_trade FROM trades UNION ALL SELECT symbol, false FROM assets)
    WHERE symbol IS NOT NULL GROUP BY symbol
) s
"""
