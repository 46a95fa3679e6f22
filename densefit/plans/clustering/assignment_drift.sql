-- The moves of points from their stored cluster to their live one.
WITH valid AS MATERIALIZED (
    SELECT * REPLACE (list_filter(features, lambda v: isfinite(v)) AS features) FROM points
    WHERE len(features) = 16 AND len(list_filter(features, lambda v: isfinite(v))) = 16
), assigned AS (
    SELECT valid.*, cluster_no, center, list_distance(features, center) AS distance
    FROM valid JOIN centers ON center_set = 'live'
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, cluster_no) = 1
), stored AS (
    SELECT point_id, cluster_no FROM assignment_log
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY assigned_at DESC, cluster_no) = 1
), moves AS (
    SELECT coalesce(stored.cluster_no, -1) AS old_cluster, assigned.cluster_no AS new_cluster,
        count(*) AS n_points
    FROM assigned LEFT JOIN stored USING (point_id) GROUP BY ALL
)
SELECT *, n_points / sum(n_points) OVER (PARTITION BY old_cluster) AS fraction FROM moves
