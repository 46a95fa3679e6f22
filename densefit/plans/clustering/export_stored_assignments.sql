-- The valid points that have a stored label.
WITH valid AS MATERIALIZED (
    SELECT * REPLACE (list_filter(features, lambda v: isfinite(v)) AS features) FROM points
    WHERE len(features) = 16 AND len(list_filter(features, lambda v: isfinite(v))) = 16
), stored AS (
    SELECT point_id, cluster_no FROM assignment_log
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY assigned_at DESC, cluster_no) = 1
)
SELECT point_id,
    features[1] AS c0, features[2] AS c1, features[3] AS c2, features[4] AS c3,
    features[5] AS c4, features[6] AS c5, features[7] AS c6, features[8] AS c7,
    features[9] AS c8, features[10] AS c9, features[11] AS c10, features[12] AS c11,
    features[13] AS c12, features[14] AS c13, features[15] AS c14, features[16] AS c15,
    cluster_no
FROM valid JOIN stored USING (point_id)
