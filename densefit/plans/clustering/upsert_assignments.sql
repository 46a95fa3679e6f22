-- The stored labels after recent points are relabeled and removed points deleted.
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
), batch AS (
    SELECT point_id, cluster_no FROM assigned WHERE arrived_at >= TIMESTAMP '2025-02-01'
)
SELECT point_id, coalesce(batch.cluster_no, stored.cluster_no) AS cluster_no,
    CASE
        WHEN stored.cluster_no IS NULL THEN 'inserted'
        WHEN batch.cluster_no <> stored.cluster_no THEN 'updated'
        ELSE 'kept'
    END AS outcome
FROM stored FULL JOIN batch USING (point_id)
WHERE point_id IN (SELECT point_id FROM points)
