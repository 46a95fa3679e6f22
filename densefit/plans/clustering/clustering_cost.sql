-- The total distance of the valid points to each center set.
WITH valid AS MATERIALIZED (
    SELECT * REPLACE (list_filter(features, lambda v: isfinite(v)) AS features) FROM points
    WHERE len(features) = 16 AND len(list_filter(features, lambda v: isfinite(v))) = 16
), nearest AS (
    SELECT center_set, unnest(min({'distance': list_distance(features, center), 'cluster_no': cluster_no}))
    FROM valid JOIN centers ON len(center) = len(features) GROUP BY center_set, point_id
), sizes AS (
    SELECT center_set, CAST(count(*) AS INTEGER) AS k FROM centers GROUP BY center_set
)
SELECT center_set, k, count(distance) AS n,
    coalesce(sum(distance), 0) AS sum_distance, coalesce(sum(distance ^ 2), 0) AS sum_squared_distance,
    CAST(k - count(DISTINCT cluster_no) AS INTEGER) AS empty_clusters
FROM sizes LEFT JOIN nearest USING (center_set) GROUP BY center_set, k
