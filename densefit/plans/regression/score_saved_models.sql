-- The squared error and R² of every usable model on all valid samples.
WITH valid AS (
    SELECT * FROM labeled_points
    WHERE isfinite(label) AND len(features) = 10 AND len(list_filter(features, lambda v: isfinite(v))) = 10
), usable AS MATERIALIZED (
    SELECT * FROM linear_models
    WHERE isfinite(intercept) AND len(weights) = 10 AND len(list_filter(weights, lambda w: isfinite(w))) = 10
), scores AS (
    SELECT model_name, count(label) AS n, var_pop(label) * count(label) AS sst,
        sum((list_sum([features[i] * weights[i] FOR i IN range(1, 11)]) + intercept - label) ^ 2) AS sse
    FROM usable LEFT JOIN valid ON len(features) = len(weights) GROUP BY model_name
)
SELECT model_name, n IS NOT NULL AS usable, n, sse, sse / n AS mse, sst, 1 - sse / nullif(sst, 0) AS r2
FROM linear_models LEFT JOIN scores USING (model_name)
