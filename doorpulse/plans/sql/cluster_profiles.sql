WITH doors AS (
    SELECT metrics.*, registry.usage_scenario AS segment,
           count(environment) OVER (PARTITION BY segment, environment) AS environment_votes,
           count(metrics.door_type) OVER (PARTITION BY segment, metrics.door_type) AS type_votes
    FROM ${door_behavior_metrics} metrics LEFT JOIN doors_registry registry USING (door_id)
)
SELECT segment, count(*) AS door_count,
       (round_even(avg((avg_cycles_per_day * 1000)::BIGINT), 0) / 1000)::DECIMAL(10, 3) AS avg_cycles_per_day,
       (round_even(avg((peak_usage_cycles * 1000)::BIGINT), 0) / 1000)::DECIMAL(10, 3) AS peak_usage_cycles,
       (round_even(avg((avg_motor_temp * 1000)::BIGINT), 0) / 1000)::DECIMAL(10, 3) AS avg_motor_temp,
       (round_even(avg((temp_variability * 1000)::BIGINT), 0) / 1000)::DECIMAL(10, 3) AS temp_variability,
       (round_even(avg((sensor_activation_rate * 1000)::BIGINT), 0) / 1000)::DECIMAL(10, 3) AS sensor_activation_rate,
       first(environment ORDER BY environment_votes DESC, environment) AS environment,
       first(door_type ORDER BY type_votes DESC, door_type) AS door_type
FROM doors
GROUP BY segment
