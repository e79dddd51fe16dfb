SELECT incident_id, door_id, i.event_time AS incident_time, log_name, r.event_time AS stop_time, motor_torque
FROM incident_events i JOIN ${readings} r USING (door_id)
WHERE emergency_stop_activated AND r.event_time BETWEEN i.event_time - INTERVAL 10 MINUTE AND i.event_time
