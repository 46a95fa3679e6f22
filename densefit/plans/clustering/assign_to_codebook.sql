-- Every valid point's two nearest codebook centers.
WITH valid AS MATERIALIZED (
    SELECT * REPLACE (list_filter(features, lambda v: isfinite(v)) AS features) FROM points
    WHERE len(features) = 16 AND len(list_filter(features, lambda v: isfinite(v))) = 16
), measured AS (
    SELECT point_id, {'distance': list_distance(features, center), 'cluster_no': cluster_no} AS candidate
    FROM valid JOIN centers ON center_set = 'codebook'
), nearest AS (
    SELECT point_id, min(candidate, 2) AS two FROM measured GROUP BY point_id
)
SELECT point_id, two[1].cluster_no AS cluster_no, two[1].distance AS distance,
    two[2].cluster_no AS second_no, two[2].distance AS second_distance
FROM nearest
