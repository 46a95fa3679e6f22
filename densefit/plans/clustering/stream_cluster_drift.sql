-- Each live cluster's daily size, spread and offset from its center.
WITH valid AS MATERIALIZED (
    SELECT * REPLACE (list_filter(features, lambda v: isfinite(v)) AS features) FROM points
    WHERE len(features) = 16 AND len(list_filter(features, lambda v: isfinite(v))) = 16
), assigned AS (
    SELECT valid.*, cluster_no, center, list_distance(features, center) AS distance
    FROM valid JOIN centers ON center_set = 'live'
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, cluster_no) = 1
), cells AS (
    SELECT CAST(measured_at AS DATE) AS measured_on, cluster_no, distance,
        unnest(range(16)) AS dim, unnest(features) - unnest(center) AS difference
    FROM assigned WHERE measured_at IS NOT NULL
), daily AS (
    SELECT measured_on, cluster_no, dim, count(*) AS n, avg(distance) AS radius, avg(difference) AS shift
    FROM cells GROUP BY ALL
)
SELECT measured_on, cluster_no, max(n) AS n_points, max(radius) AS mean_distance,
    sqrt(sum(shift ^ 2)) AS drift
FROM daily GROUP BY ALL
