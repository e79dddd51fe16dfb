WITH candidates AS (
    SELECT *, event_date + to_days(unnest([0, 1, 2])) + INTERVAL 86399 SECOND AS cutoff_time FROM ${readings}
), features AS (
    SELECT cutoff_time, door_id, coalesce(max(door_type), '0') AS door_type,
           coalesce(max(usage_scenario), '0') AS usage_scenario, count(motor_torque) AS total_ops,
           coalesce(max(motor_temperature), 0) AS temp_max, coalesce(avg(motor_torque), 0) AS torque_mean,
           count(*) FILTER (emergency_stop_activated) AS emergency_stops
    FROM candidates
    WHERE event_time BETWEEN cutoff_time - INTERVAL 48 HOUR AND cutoff_time
    GROUP BY cutoff_time, door_id
)
SELECT features.*, coalesce(maintenance_type, '0') AS maintenance_type,
       coalesce(number_of_past_failures, 0) AS number_of_past_failures,
       (SELECT count(*) FROM incident_events i WHERE i.door_id = features.door_id
        AND i.event_time BETWEEN cutoff_time - INTERVAL 48 HOUR AND cutoff_time) AS recent_failures,
       (EXISTS (FROM incident_events i WHERE i.door_id = features.door_id
                AND i.event_time BETWEEN cutoff_time AND cutoff_time + INTERVAL 30 DAY))::INT AS will_fail
FROM features LEFT JOIN maintenance_history USING (door_id)
