-- The line of the label on each feature alone, ranked by R².
WITH valid AS (
    SELECT * FROM labeled_points
    WHERE isfinite(label) AND len(features) = 10 AND len(list_filter(features, lambda v: isfinite(v))) = 10
), pairs AS (
    SELECT CAST(unnest(range(10)) AS INTEGER) AS dim, unnest(features) AS x, label AS y FROM valid
), shifted AS (
    SELECT *, x - min(x) OVER own AS u, y - min(y) OVER own AS v
    FROM pairs WINDOW own AS (PARTITION BY dim)
), centered AS (
    SELECT *, u - avg(u) OVER own AS dx, v - avg(v) OVER own AS dy
    FROM shifted WINDOW own AS (PARTITION BY dim)
), fits AS (
    SELECT dim, count(*) AS n, min(x) + avg(u) AS mean_x, avg(y) AS mean_y,
        sum(dx * dx) AS sxx, sum(dy * dy) AS syy, sum(dx * dy) AS sxy, sxy / nullif(sxx, 0) AS slope
    FROM centered GROUP BY dim
)
SELECT dim, n, slope, mean_y - slope * mean_x AS intercept, slope * sxy / nullif(syy, 0) AS r2,
    CAST(row_number() OVER (ORDER BY r2 DESC NULLS LAST, dim) AS INTEGER) AS place
FROM fits
