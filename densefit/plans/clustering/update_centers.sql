-- One k-means step from the center set 'start'.
WITH valid AS MATERIALIZED (
    SELECT * REPLACE (list_filter(features, lambda v: isfinite(v)) AS features) FROM points
    WHERE len(features) = 16 AND len(list_filter(features, lambda v: isfinite(v))) = 16
), assigned AS (
    SELECT valid.*, cluster_no, center, list_distance(features, center) AS distance
    FROM valid JOIN centers ON center_set = 'start'
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, cluster_no) = 1
), old AS (
    SELECT cluster_no, unnest(range(16)) AS dim, unnest(center) AS old_coordinate
    FROM centers WHERE center_set = 'start'
), moved AS (
    SELECT cluster_no, dim, old_coordinate, count(point_id) AS n_points,
        coalesce(sum(features[dim + 1]), 0) AS total, avg(features[dim + 1]) AS coordinate
    FROM old LEFT JOIN assigned USING (cluster_no) GROUP BY ALL
), shifts AS (
    SELECT *, sqrt(sum((coordinate - old_coordinate) ^ 2) OVER (PARTITION BY cluster_no)) AS shift FROM moved
)
SELECT cluster_no, CAST(dim AS INTEGER) AS dim, n_points, total, coordinate, shift,
    coalesce(max(shift) OVER () <= 0.0001, true) AS converged
FROM shifts
