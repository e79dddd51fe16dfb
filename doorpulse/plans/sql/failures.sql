SELECT * FROM incident_events WHERE door_id IS NOT NULL AND event_time IS NOT NULL
