"""DuckDB SQL equivalents of the closed-form model plans."""

from tickloom.plans.inputs_sql import STORED_BARS, is_finite_positive_sql

_IS_VALID_SWING = "isfinite(price_swing_pct) AND price_swing_pct >= 0"

CLIPPED_SWING_BASELINE = f"""
WITH RECURSIVE clipped AS (
    SELECT symbol, count(*) AS bar_count, 0 AS rounds, list(price_swing_pct) AS swings
    FROM {STORED_BARS} WHERE {is_finite_positive_sql("price_swing_pct")} GROUP BY symbol
    UNION ALL
    SELECT symbol, bar_count, rounds + 1, [swing FOR swing IN swings IF swing <= cutoff]
    FROM (SELECT *, list_avg(swings) + 3 * list_stddev_samp(swings) AS cutoff FROM clipped)
    WHERE list_max(swings) > cutoff AND list_max(swings) > list_min(swings)
)
SELECT symbol, bar_count, rounds, len(swings) AS kept_count, list_avg(swings) AS normal_swing,
       list_max(swings) AS max_normal_swing
FROM clipped QUALIFY rounds = max(rounds) OVER (PARTITION BY symbol)
"""

SWING_FORECAST_BY_SYMBOL = f"""
WITH swings AS (
    SELECT symbol, window_start, price_swing_pct AS swing FROM {STORED_BARS} WHERE {_IS_VALID_SWING}
)
SELECT x.symbol, count(y.swing) AS pair_count, regr_intercept(y.swing, x.swing) AS intercept,
       regr_slope(y.swing, x.swing) AS slope, max(x.window_start) AS last_start,
       intercept + slope * arg_max(x.swing, x.window_start) AS forecast_swing
FROM swings x
LEFT JOIN swings y ON y.symbol = x.symbol AND y.window_start = x.window_start + INTERVAL 1 MINUTE
GROUP BY x.symbol
HAVING pair_count >= 5
    AND max(x.swing) FILTER (y.swing >= 0) - min(x.swing) FILTER (y.swing >= 0) > 0.000001
"""

BAR_OUTLIER_SCORES = f"""
SELECT window_start, symbol,
       (dx * dx * yy - 2 * dx * dy * xy + dy * dy * xx) / (xx * yy - xy * xy) AS score,
       score > 9.21 AS is_outlier
FROM (
    SELECT *, x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy, var_samp(x) OVER w AS xx,
           var_samp(y) OVER w AS yy, covar_samp(x, y) OVER w AS xy
    FROM (
        SELECT window_start, symbol, ln(total_volume) AS x, ln(1 + price_swing_pct) AS y
        FROM {STORED_BARS} WHERE {is_finite_positive_sql("total_volume")} AND {_IS_VALID_SWING}
    )
    WINDOW w AS (PARTITION BY symbol)
    QUALIFY count(*) OVER w >= 20 AND min(x) OVER w < max(x) OVER w
        AND min(y) OVER w < max(y) OVER w AND abs(corr(x, y) OVER w) < 0.999
)
"""
