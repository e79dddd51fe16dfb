WITH centroids AS (
    SELECT cluster_id, count(*) AS doors, [avg(m1), avg(m2), avg(m3), avg(m4), avg(m5)] AS center
    FROM ${complete_behavior_metrics} JOIN ${dbscan_segments} USING (door_id)
    WHERE cluster_id >= 0
    GROUP BY cluster_id
)
SELECT own.cluster_id, own.doors, other.cluster_id AS nearest_cluster_id, other.doors AS nearest_doors,
       list_distance(own.center, other.center) AS centroid_distance
FROM centroids own LEFT JOIN centroids other ON own.cluster_id <> other.cluster_id
QUALIFY row_number() OVER (PARTITION BY own.cluster_id ORDER BY centroid_distance, other.cluster_id) = 1
