SELECT incident_id, door_id, event_time, prev_time, next_time, days_to_next_failure FROM ${incident_neighbors}
