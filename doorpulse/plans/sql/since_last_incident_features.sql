WITH doors AS (
    SELECT door_id, max(event_time) AS last_incident_time
    FROM (SELECT door_id, event_time FROM ${failures} UNION ALL SELECT door_id, NULL FROM ${readings})
    GROUP BY door_id
)
SELECT doors.door_id, last_incident_time, count(event_time) AS readings, max(event_time) AS last_reading_time,
       avg(motor_temperature) AS motor_temp_mean, max(motor_temperature) AS motor_temp_max,
       avg(motor_torque) AS motor_torque_mean, max(motor_torque) AS motor_torque_max,
       count(*) FILTER (emergency_stop_activated) AS emergency_stops_count,
       count(*) FILTER (safety_photocell_blocked) AS photocell_blocks_count
FROM doors
LEFT JOIN ${readings} r ON r.door_id = doors.door_id
    AND event_time > coalesce(last_incident_time, '-infinity'::TIMESTAMP)
GROUP BY ALL
