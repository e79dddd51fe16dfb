SELECT i.incident_id, i.door_id, i.event_time, count(r.door_id) AS readings, max(motor_temperature) AS temp_max,
       avg(motor_torque) AS torque_mean, count(*) FILTER (emergency_stop_activated) AS emergency_stops,
       (SELECT count(*) - 1 FROM incident_events other WHERE other.door_id = i.door_id
        AND other.event_time BETWEEN i.event_time - INTERVAL 48 HOUR AND i.event_time) AS other_incidents
FROM ${failures} i
LEFT JOIN ${readings} r ON r.door_id = i.door_id
    AND r.event_time BETWEEN i.event_time - INTERVAL 48 HOUR AND i.event_time
GROUP BY i.incident_id, i.door_id, i.event_time
