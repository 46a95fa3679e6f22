-- The line of each series, with the number of pairs in the second load.
WITH valid AS (
    SELECT DISTINCT * FROM xy_pairs WHERE isfinite(x) AND isfinite(y)
), shifted AS (
    SELECT *, x - min(x) OVER own AS u, y - min(y) OVER own AS v
    FROM valid WINDOW own AS (PARTITION BY series_id)
), centered AS (
    SELECT *, u - avg(u) OVER own AS dx, v - avg(v) OVER own AS dy
    FROM shifted WINDOW own AS (PARTITION BY series_id)
), fits AS (
    SELECT series_id, count(*) AS n, min(x) + avg(u) AS mean_x, avg(y) AS mean_y,
        count(*) FILTER (arrived_at >= TIMESTAMP '2025-02-01') AS n_new,
        sum(dx * dx) AS sxx, sum(dy * dy) AS syy, sum(dx * dy) AS sxy, sxy / nullif(sxx, 0) AS slope
    FROM centered GROUP BY series_id
)
SELECT series_id, n, n_new, slope, mean_y - slope * mean_x AS intercept, slope * sxy / nullif(syy, 0) AS r2
FROM fits
