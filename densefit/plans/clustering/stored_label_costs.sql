-- The size and squared cost of each stored cluster, by the labels from before February and by the latest ones.
WITH valid AS MATERIALIZED (
    SELECT * REPLACE (list_filter(features, lambda v: isfinite(v)) AS features) FROM points
    WHERE len(features) = 16 AND len(list_filter(features, lambda v: isfinite(v))) = 16
), stored AS (
    SELECT labels, point_id, cluster_no FROM assignment_log, (VALUES ('first_load'), ('latest')) versions(labels)
    WHERE labels = 'latest' OR assigned_at < TIMESTAMP '2025-02-01'
    QUALIFY row_number() OVER (PARTITION BY labels, point_id ORDER BY assigned_at DESC, cluster_no) = 1
), cells AS (
    SELECT labels, cluster_no, unnest(range(16)) AS dim, unnest(features) AS value
    FROM valid JOIN stored USING (point_id)
), spreads AS (
    SELECT labels, cluster_no, count(*) AS n_points, var_pop(value) AS variance
    FROM cells GROUP BY labels, cluster_no, dim
)
SELECT labels, cluster_no, n_points, n_points * sum(variance) AS cost FROM spreads GROUP BY labels, cluster_no, n_points
