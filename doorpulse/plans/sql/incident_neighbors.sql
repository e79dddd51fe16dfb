SELECT incident_id, door_id, event_time, door_type, usage_scenario, installation_environment,
       lag(event_time) OVER door AS prev_time, lead(event_time) OVER door AS next_time,
       (epoch_us(next_time) - epoch_us(event_time)) / 86400e6 AS days_to_next_failure
FROM ${failures}
WINDOW door AS (PARTITION BY door_id ORDER BY event_time, incident_id)
