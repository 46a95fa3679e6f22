-- Every sample's prediction and residual under the current model.
SELECT sample_id,
    CASE WHEN len(features) = 10 AND len(list_filter(features, lambda v: isfinite(v))) = 10
        THEN list_sum([features[i] * weights[i] FOR i IN range(1, 11)]) + intercept
    END AS prediction,
    CASE WHEN isfinite(label) THEN prediction - label END AS residual
FROM labeled_points JOIN linear_models ON model_name = 'current'
