-- The first ten valid points of each set that has ten.
WITH valid AS MATERIALIZED (
    SELECT * REPLACE (list_filter(features, lambda v: isfinite(v)) AS features) FROM points
    WHERE len(features) = 16 AND len(list_filter(features, lambda v: isfinite(v))) = 16
), leading_points AS (
    SELECT *, row_number() OVER (PARTITION BY set_id ORDER BY point_id) AS place
    FROM valid QUALIFY place <= 10 AND count(*) OVER (PARTITION BY set_id) >= 10
)
SELECT set_id, CAST(place - 1 AS INTEGER) AS cluster_no, CAST(unnest(range(16)) AS INTEGER) AS dim,
    point_id, unnest(features) AS coordinate
FROM leading_points
