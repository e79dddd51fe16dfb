WITH lookbacks AS (
    SELECT unnest([24, 48, 168]) AS lookback_hours, TIMESTAMP '2025-01-01 23:59:59' AS cutoff
), features AS (
    SELECT cutoff, lookback_hours, door_id, coalesce(max(door_type), '0') AS door_type,
           coalesce(max(usage_scenario), '0') AS usage_scenario, count(motor_torque) AS total_ops,
           coalesce(max(motor_temperature), 0) AS temp_max, coalesce(avg(motor_torque), 0) AS torque_mean,
           count(*) FILTER (emergency_stop_activated) AS emergency_stops
    FROM ${readings} JOIN lookbacks ON event_time BETWEEN cutoff - to_hours(lookback_hours) AND cutoff
    GROUP BY cutoff, lookback_hours, door_id
)
SELECT features.* EXCLUDE (cutoff), coalesce(maintenance_type, '0') AS maintenance_type,
       coalesce(number_of_past_failures, 0) AS number_of_past_failures,
       (SELECT count(*) FROM incident_events i WHERE i.door_id = features.door_id
        AND i.event_time BETWEEN cutoff - to_hours(lookback_hours) AND cutoff) AS recent_failures,
       (EXISTS (FROM incident_events i WHERE i.door_id = features.door_id
                AND i.event_time BETWEEN cutoff AND cutoff + INTERVAL 30 DAY))::INT AS will_fail
FROM features LEFT JOIN maintenance_history USING (door_id)
