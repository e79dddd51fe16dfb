SELECT incident_id, event_time, door_id, alert_type_id, alert_type, description, technical_severity
FROM incident_events LEFT JOIN alert_types USING (alert_type_id)
