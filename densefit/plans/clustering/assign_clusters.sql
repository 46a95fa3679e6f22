-- Every point's nearest live center; null for an invalid point.
WITH valid AS MATERIALIZED (
    SELECT * REPLACE (list_filter(features, lambda v: isfinite(v)) AS features) FROM points
    WHERE len(features) = 16 AND len(list_filter(features, lambda v: isfinite(v))) = 16
), assigned AS (
    SELECT valid.*, cluster_no, center, list_distance(features, center) AS distance
    FROM valid JOIN centers ON center_set = 'live'
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, cluster_no) = 1
)
SELECT point_id, cluster_no, distance FROM points LEFT JOIN assigned USING (point_id)
