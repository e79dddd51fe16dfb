WITH RECURSIVE points AS MATERIALIZED (
    SELECT door_id,
           [z_avg_cycles_per_day, z_peak_usage_cycles, z_avg_motor_temp, z_temp_variability,
               z_sensor_activation_rate] AS z
    FROM ${standardized_behavior_features}
), pairs AS MATERIALIZED (
    SELECT a.door_id, b.door_id AS other FROM points a JOIN points b ON list_distance(a.z, b.z) <= 0.8
), cores AS MATERIALIZED (
    SELECT door_id FROM pairs GROUP BY door_id HAVING count(*) >= 10
), links AS MATERIALIZED (
    SELECT * FROM pairs WHERE door_id IN (FROM cores) AND other IN (FROM cores)
), reached(door_id, origin) AS (
    SELECT door_id, door_id FROM links GROUP BY door_id HAVING door_id = min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (door_id)
), clusters AS (
    SELECT door_id AS other, dense_rank() OVER (ORDER BY min(origin)) - 1 AS number FROM reached GROUP BY door_id
)
SELECT door_id, coalesce(min(number), -1)::INT AS cluster_id, count(*) >= 10 AS is_core
FROM pairs LEFT JOIN clusters USING (other)
GROUP BY door_id
