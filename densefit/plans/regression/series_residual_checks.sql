WITH pairs AS (
    SELECT DISTINCT pair_id, series_id, x, y, measured_at
    FROM xy_pairs
    WHERE isfinite(x) AND isfinite(y) AND measured_at IS NOT NULL
), shifted AS (
    SELECT * REPLACE (x - min(x) OVER series AS x, y - min(y) OVER series AS y)
    FROM pairs
    WINDOW series AS (PARTITION BY series_id)
), centered AS (
    SELECT *, x - avg(x) OVER series AS u, y - avg(y) OVER series AS v
    FROM shifted
    WINDOW series AS (PARTITION BY series_id)
), residuals AS (
    SELECT *, u * sum(u * v) OVER series / nullif(sum(u * u) OVER series, 0) - v AS e
    FROM centered
    WINDOW series AS (PARTITION BY series_id)
), steps AS (
    SELECT *, e - lag(e) OVER (PARTITION BY series_id ORDER BY measured_at, pair_id) AS step FROM residuals
), sums AS (
    SELECT series_id, count(*) AS n,
        count(*) > 2 AND sum(v * v) > 0 AND sum(e * e) >= 1e-9 * sum(v * v) AS is_defined,
        sum(step * step) / sum(e * e) AS ratio,
        count(*) * corr(e * e, u) ^ 2 AS statistic,
        var_pop(e * e) < 1e-9 * avg(e * e) ^ 2 AS is_even
    FROM steps
    GROUP BY series_id
)
SELECT series_id, n,
    CASE WHEN is_defined THEN ratio END AS durbin_watson,
    CASE WHEN is_defined THEN if(is_even OR statistic < 1e-9, 0, statistic) END AS breusch_pagan
FROM sums
