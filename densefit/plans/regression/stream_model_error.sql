-- The current model's daily error and bias in each dataset.
WITH valid AS (
    SELECT * FROM labeled_points
    WHERE isfinite(label) AND len(features) = 10 AND len(list_filter(features, lambda v: isfinite(v))) = 10
), scored AS (
    SELECT valid.*, list_sum([features[i] * weights[i] FOR i IN range(1, 11)]) + intercept - label AS residual
    FROM valid JOIN linear_models ON model_name = 'current' WHERE measured_at IS NOT NULL
)
SELECT dataset_id, CAST(measured_at AS DATE) AS measured_on, count(*) AS n,
    count(*) FILTER (arrived_at > measured_at + INTERVAL 1 HOUR) AS n_late,
    avg(residual ^ 2) AS mse, avg(residual) AS mean_residual
FROM scored GROUP BY ALL
