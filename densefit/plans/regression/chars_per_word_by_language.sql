-- The line of characters on words in each language.
WITH sized AS (
    SELECT lang, CAST(len(string_split(text, ' ')) AS DOUBLE) AS x, CAST(n_chars AS DOUBLE) AS y
    FROM documents WHERE text IS NOT NULL AND n_chars IS NOT NULL
), shifted AS (
    SELECT *, x - min(x) OVER own AS u, y - min(y) OVER own AS v
    FROM sized WINDOW own AS (PARTITION BY lang)
), centered AS (
    SELECT *, u - avg(u) OVER own AS dx, v - avg(v) OVER own AS dy
    FROM shifted WINDOW own AS (PARTITION BY lang)
), fits AS (
    SELECT lang, count(*) AS n, min(x) + avg(u) AS mean_x, avg(y) AS mean_y,
        sum(dx * dx) AS sxx, sum(dy * dy) AS syy, sum(dx * dy) AS sxy, sxy / nullif(sxx, 0) AS slope
    FROM centered GROUP BY lang
), errors AS (
    SELECT *, CASE WHEN syy - slope * sxy < 1e-9 * syy THEN 0 ELSE syy - slope * sxy END AS sse,
        CASE WHEN n > 2 THEN sse / (n - 2) END AS variance
    FROM fits
)
SELECT lang, n, slope, mean_y - slope * mean_x AS intercept, 1 - sse / nullif(syy, 0) AS r2,
    sqrt(variance / sxx) AS se_slope, sqrt(variance / n + variance * mean_x ^ 2 / sxx) AS se_intercept
FROM errors
