-- The points of each set, counted by their first fault.
SELECT set_id,
    CASE
        WHEN features IS NULL THEN 'missing'
        WHEN len(features) <> 16 THEN 'wrong_length'
        WHEN list_count(features) < 16 THEN 'null_value'
        WHEN len(list_filter(features, lambda v: isfinite(v))) < 16 THEN 'not_finite'
        ELSE 'ok'
    END AS status,
    count(*) AS n_points, min(point_id) AS first_point_id
FROM points GROUP BY ALL
