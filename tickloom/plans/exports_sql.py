"""DuckDB SQL equivalents of the export plans."""

SERIES_RENAME = """
SELECT result_id, panel, point_time AS time, point_value AS value,
       string_split(series_label, 'value ')[-1] AS metric
FROM series_frames WHERE series_label IS NOT NULL AND point_time IS NOT NULL
"""

SERIES_MERGE_RENAME_SPLIT = f"""
SELECT panel, metric, row_number() OVER (w ORDER BY time, result_id, value NULLS LAST) AS position,
       time, value, count(*) OVER w AS series_length
FROM ({SERIES_RENAME}) WINDOW w AS (PARTITION BY panel, metric)
"""

SERIES_WIDE_TABLE = f"""
SELECT metric, time, max(value) FILTER (panel = 'price') AS price,
       max(value) FILTER (panel = 'volume') AS volume, max(value) FILTER (panel = 'swing') AS swing
FROM (
    FROM ({SERIES_RENAME}) WHERE panel IN ('price', 'volume', 'swing')
    QUALIFY row_number() OVER (
        PARTITION BY panel, metric, time ORDER BY result_id DESC, value DESC NULLS LAST) = 1
)
GROUP BY metric, time
"""
