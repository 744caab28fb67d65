"""DuckDB equivalents of the regression queries expressible in SQL. All models are fitted directly on the rows."""

from smeltwork.plans.tabular.records import FEATURES
from smeltwork.plans.tabular.sql import (
    GOLD,
    GOLD_COLUMNS,
    IS_COMPLETE,
    group_fit_statistics,
    with_residuals,
    encode_flags,
)

CORRELATIONS = f"""
    WITH cells AS (SELECT record_id, t, name, value FROM {GOLD} UNPIVOT (value FOR name IN ({GOLD_COLUMNS})))
    SELECT a.t, a.name AS column_a, b.name AS column_b, count(*) AS n_gold,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN round(corr(a.value, b.value), 6) END AS correlation
    FROM cells a JOIN cells b ON a.record_id = b.record_id AND a.name < b.name
    GROUP BY ALL"""

ROW_INFLUENCE = f"""
    WITH scored AS (
        SELECT *, count(*) OVER w AS n, sum(residual ** 2) OVER w AS sse, round(sum(leverage) OVER w) AS rank,
            leverage <= 0.999999 AND sse >= 1e-6 AS has_slack
        FROM {with_residuals(GOLD, "t")} WINDOW w AS (PARTITION BY t))
    SELECT record_id, t, y - residual AS fitted, if(has_slack, residual, 0) AS residual, leverage,
        CASE WHEN has_slack THEN residual ** 2 * leverage / (rank * sse / (n - rank) * (1 - leverage) ** 2)
            END AS cooks_distance
    FROM scored"""

_ABLATED_FEATURES = ", ".join(
    f"if(starts_with('{name}', left_out), 0, {name}) AS {name}" for name in FEATURES
)

INPUT_ABLATION = f"""
    WITH variants AS (
        SELECT * REPLACE ({_ABLATED_FEATURES})
        FROM (SELECT *, unnest(['none', 'age', 'height', 'weight', 'total_money', 'avgbpm', 'edu', 'sex']) AS left_out
            FROM {GOLD}))
    SELECT t, left_out, max(mse) FILTER (left_out = 'none') OVER (PARTITION BY t) AS mse_full, mse AS mse_without
    FROM {group_fit_statistics("variants", "t, left_out")} QUALIFY left_out <> 'none'"""

HEIGHT_SWEEP = f"""
    WITH variants AS (
        SELECT *, {encode_flags("DOUBLE")}, unnest([10, 50, 0]) AS min_height, unnest([90, 209, 219]) AS max_height
        FROM person_records),
    kept AS (SELECT * FROM variants WHERE {IS_COMPLETE} AND height BETWEEN min_height AND max_height)
    SELECT t, min_height, max_height, coalesce(n, 0) AS n_kept, 100 * n_kept / delivered AS pct_kept, mse
    FROM (SELECT t, min_height, max_height, count(*) AS delivered FROM variants GROUP BY ALL)
    LEFT JOIN {group_fit_statistics("kept", "t, min_height, max_height")} USING (t, min_height, max_height)"""

VARIANCE_TREND = f"""
    SELECT t, var_estimate, var_estimate / nullif(t, 0) AS ratio,
        nullif(regr_slope(var_estimate, t) OVER (), 'NaN') AS trend_slope,
        regr_intercept(var_estimate, t) OVER () + trend_slope * t AS trend_value
    FROM (SELECT t, round(sse / (n - 9), 4) AS var_estimate FROM {group_fit_statistics(GOLD, "t")} WHERE n > 9)"""

ROLLING_FITS = f"""
    WITH windows AS (SELECT * EXCLUDE (t), t + unnest([0, 1, 2]) AS t FROM {GOLD})
    SELECT t, coalesce(n, 0) AS n_window, mse, 1 - sse / n / nullif(variance, 0) AS r2
    FROM (SELECT DISTINCT t FROM person_records) LEFT JOIN {group_fit_statistics("windows", "t")} USING (t)"""

CHOW_TESTS = f"""
    WITH apart AS (
        SELECT t AS later_t, lag(t) OVER w AS prev_t, sse + lag(sse) OVER w AS sse_apart,
            rank + lag(rank) OVER w AS rank_apart
        FROM {group_fit_statistics(GOLD, "t")} WINDOW w AS (ORDER BY t) QUALIFY prev_t NOT NULL),
    together AS (SELECT * FROM apart JOIN {GOLD} ON t IN (later_t, prev_t))
    SELECT later_t AS t, prev_t, rank_apart - rank AS df_between, n - rank_apart AS df_within,
        CASE WHEN df_between <> 0 AND df_within <> 0 AND sse_apart >= 1e-6
            THEN (sse - sse_apart) / df_between / (sse_apart / df_within) END AS f_stat
    FROM apart JOIN {group_fit_statistics("together", "later_t")} USING (later_t)"""

_SQUARED_RESIDUALS = (
    f"(SELECT t, {', '.join(FEATURES)}, residual ** 2 AS y FROM residuals)"
)

NOISE_TESTS = f"""
    WITH residuals AS MATERIALIZED (SELECT * FROM {with_residuals(GOLD, "t")}),
    moments AS (
        SELECT t, count(*) AS n_gold, CASE WHEN n_gold > 20 AND avg(residual ** 2) >= 1e-6 THEN avg(residual ** 2) END
            AS m2, avg(residual ** 3) / m2 ** 1.5 AS skewness, avg(residual ** 4) / m2 ** 2 - 3 AS excess_kurtosis
        FROM residuals GROUP BY t)
    SELECT t, n_gold, skewness, excess_kurtosis,
        n_gold * (skewness ** 2 / 6 + excess_kurtosis ** 2 / 24) AS normality_stat,
        CASE WHEN excess_kurtosis >= -1.999999 THEN n_gold - sse / variance END AS spread_stat
    FROM moments JOIN {group_fit_statistics(_SQUARED_RESIDUALS, "t")} USING (t)"""
