-- The current model's squared error and R² in each dataset.
WITH valid AS (
    SELECT * FROM labeled_points
    WHERE isfinite(label) AND len(features) = 10 AND len(list_filter(features, lambda v: isfinite(v))) = 10
)
SELECT dataset_id, count(*) AS n,
    sum((list_sum([features[i] * weights[i] FOR i IN range(1, 11)]) + intercept - label) ^ 2) AS sse,
    sse / n AS mse, if(min(label) = max(label), 0, var_pop(label) * n) AS sst, 1 - sse / nullif(sst, 0) AS r2
FROM valid JOIN linear_models ON model_name = 'current' GROUP BY dataset_id
