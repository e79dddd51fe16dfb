WITH lookback AS (
    SELECT *, max(event_time) OVER (PARTITION BY door_id) AS cutoff_time
    FROM ${readings}
    QUALIFY event_time >= cutoff_time - INTERVAL 48 HOUR
), features AS (
    SELECT door_id, cutoff_time, coalesce(max(door_type), '0') AS door_type,
           coalesce(max(usage_scenario), '0') AS usage_scenario, count(motor_torque) AS total_ops,
           coalesce(max(motor_temperature), 0) AS temp_max, coalesce(avg(motor_torque), 0) AS torque_mean,
           count(*) FILTER (emergency_stop_activated) AS emergency_stops
    FROM lookback
    GROUP BY door_id, cutoff_time
)
SELECT features.*, coalesce(maintenance_type, '0') AS maintenance_type,
       coalesce(number_of_past_failures, 0) AS number_of_past_failures,
       (SELECT count(*) FROM incident_events i WHERE i.door_id = features.door_id
        AND i.event_time BETWEEN cutoff_time - INTERVAL 48 HOUR AND cutoff_time) AS recent_failures
FROM features LEFT JOIN maintenance_history USING (door_id)
