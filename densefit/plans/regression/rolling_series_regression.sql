-- Each series' line over the seven days up to each day on which it was measured.
WITH valid AS (
    SELECT DISTINCT * FROM xy_pairs WHERE isfinite(x) AND isfinite(y)
), days AS (
    SELECT DISTINCT series_id, CAST(measured_at AS DATE) AS measured_on FROM valid
), recent AS (
    SELECT series_id, measured_on, x, y FROM days JOIN valid USING (series_id)
    WHERE CAST(measured_at AS DATE) BETWEEN measured_on - 6 AND measured_on
), shifted AS (
    SELECT *, x - min(x) OVER own AS u, y - min(y) OVER own AS v
    FROM recent WINDOW own AS (PARTITION BY series_id, measured_on)
), centered AS (
    SELECT *, u - avg(u) OVER own AS dx, v - avg(v) OVER own AS dy
    FROM shifted WINDOW own AS (PARTITION BY series_id, measured_on)
), fits AS (
    SELECT series_id, measured_on, count(*) AS n, min(x) + avg(u) AS mean_x, avg(y) AS mean_y,
        sum(dx * dx) AS sxx, sum(dy * dy) AS syy, sum(dx * dy) AS sxy, sxy / nullif(sxx, 0) AS slope
    FROM centered GROUP BY series_id, measured_on
)
SELECT series_id, measured_on, n, slope, mean_y - slope * mean_x AS intercept FROM fits
