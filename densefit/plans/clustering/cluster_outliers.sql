-- The points over three standard deviations farther from their center than usual.
WITH valid AS MATERIALIZED (
    SELECT * REPLACE (list_filter(features, lambda v: isfinite(v)) AS features) FROM points
    WHERE len(features) = 16 AND len(list_filter(features, lambda v: isfinite(v))) = 16
), assigned AS (
    SELECT valid.*, cluster_no, center, list_distance(features, center) AS distance
    FROM valid JOIN centers ON center_set = 'live'
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, cluster_no) = 1
)
SELECT point_id, set_id, cluster_no, distance,
    (distance - avg(distance) OVER own) / stddev_pop(distance) OVER own AS score
FROM assigned WINDOW own AS (PARTITION BY cluster_no)
QUALIFY score > 3 AND min(distance) OVER own < max(distance) OVER own
