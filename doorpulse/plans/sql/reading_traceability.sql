SELECT event_time AS log_timestamp, door_id, installation_environment, criticality_level, sla_category
FROM pedestrian_operations_log
JOIN doors_registry USING (door_id)
JOIN context_criticality ON environment_type = installation_environment
