-- Every weight of every model whose values are all finite, with the model's error on all valid samples.
WITH valid AS (
    SELECT * FROM labeled_points
    WHERE isfinite(label) AND len(features) = 10 AND len(list_filter(features, lambda v: isfinite(v))) = 10
), exported AS MATERIALIZED (
    SELECT * FROM linear_models
    WHERE isfinite(intercept) AND len(weights) > 0 AND len(list_filter(weights, lambda w: isfinite(w))) = len(weights)
), scores AS (
    SELECT model_name, avg((list_sum([features[i] * weights[i] FOR i IN range(1, 11)]) + intercept - label) ^ 2) AS mse
    FROM exported JOIN valid ON len(features) = len(weights) GROUP BY model_name
)
SELECT model_name, CAST(unnest(range(len(weights))) AS INTEGER) AS dim, unnest(weights) AS weight, intercept,
    CAST(len(weights) AS INTEGER) AS num_features, '1.0' AS format_version, mse
FROM exported LEFT JOIN scores USING (model_name)
