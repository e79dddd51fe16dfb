WITH moments AS (SELECT door_id, event_time, min(incident_id) AS incident_id FROM ${failures} GROUP BY ALL)
SELECT log_name, r.door_id, r.event_time, ahead.incident_id AS next_incident_id,
       (epoch_us(ahead.event_time) - epoch_us(r.event_time)) / 86400e6 AS days_to_failure,
       (epoch_us(r.event_time) - epoch_us(behind.event_time)) / 86400e6 AS days_since_failure
FROM ${readings} r
ASOF LEFT JOIN moments ahead ON r.door_id = ahead.door_id AND r.event_time <= ahead.event_time
ASOF LEFT JOIN moments behind ON r.door_id = behind.door_id AND r.event_time > behind.event_time
