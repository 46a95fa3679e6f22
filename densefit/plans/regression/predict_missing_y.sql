-- The value of each series' line where a pair lacks its y.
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
        sum(dx * dx) AS sxx, sum(dy * dy) AS syy, sum(dx * dy) AS sxy, sxy / nullif(sxx, 0) AS slope
    FROM centered GROUP BY series_id
), errors AS (
    SELECT *, CASE WHEN syy - slope * sxy < 1e-9 * syy THEN 0 ELSE syy - slope * sxy END AS sse,
        CASE WHEN n > 2 THEN sse / (n - 2) END AS variance
    FROM fits
), missing AS (
    SELECT DISTINCT pair_id, series_id, x FROM xy_pairs WHERE isfinite(x) AND isfinite(y) IS NOT TRUE
)
SELECT pair_id, series_id, mean_y + slope * (x - mean_x) AS predicted_y,
    sqrt(variance * (1 + 1 / n + (x - mean_x) ^ 2 / sxx)) AS se_prediction
FROM missing LEFT JOIN errors USING (series_id)
