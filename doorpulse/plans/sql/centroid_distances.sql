WITH centroids AS (
    SELECT environment, count(*) AS doors, [avg(m1), avg(m2), avg(m3), avg(m4), avg(m5)] AS center
    FROM ${complete_behavior_metrics}
    GROUP BY environment
)
SELECT a.environment AS environment_a, b.environment AS environment_b, a.doors AS doors_a, b.doors AS doors_b,
       list_distance(a.center, b.center) AS centroid_distance
FROM centroids a JOIN centroids b ON a.environment < b.environment
