-- The center and spread of each stored cluster.
WITH valid AS MATERIALIZED (
    SELECT * REPLACE (list_filter(features, lambda v: isfinite(v)) AS features) FROM points
    WHERE len(features) = 16 AND len(list_filter(features, lambda v: isfinite(v))) = 16
), stored AS (
    SELECT point_id, cluster_no FROM assignment_log
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY assigned_at DESC, cluster_no) = 1
), cells AS (
    SELECT point_id, cluster_no, unnest(range(16)) AS dim, unnest(features) AS value
    FROM valid JOIN stored USING (point_id)
), shapes AS (
    SELECT cluster_no, dim, count(*) AS n_points, avg(value) AS coordinate, stddev_pop(value) AS deviation
    FROM cells GROUP BY ALL
), distances AS (
    SELECT cluster_no, sqrt(sum((value - coordinate) ^ 2)) AS distance
    FROM cells JOIN shapes USING (cluster_no, dim) GROUP BY cluster_no, point_id
), radii AS (
    SELECT cluster_no, avg(distance) AS mean_distance FROM distances GROUP BY cluster_no
)
SELECT cluster_no, CAST(dim AS INTEGER) AS dim, n_points, coordinate, deviation, mean_distance
FROM shapes JOIN radii USING (cluster_no)
