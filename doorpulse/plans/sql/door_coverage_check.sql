WITH sightings(door_id, source) AS (
    SELECT door_id, log_name FROM ${log_rows}
    UNION ALL SELECT door_id, 'incidents' FROM incident_events
    UNION ALL SELECT door_id, 'registry' FROM doors_registry
    UNION ALL SELECT door_id, 'maintenance' FROM maintenance_history
)
SELECT door_id, count(*) FILTER (source = 'pedestrian_operations_log') AS pedestrian_rows,
       count(*) FILTER (source = 'industrial_operations_log') AS industrial_rows,
       count(*) FILTER (source = 'garage_operations_log') AS garage_rows,
       count(*) FILTER (source = 'incidents') AS incident_rows,
       (count(DISTINCT source) FILTER (source LIKE '%log'))::INT AS log_count,
       bool_or(source = 'registry') AS in_registry, bool_or(source = 'maintenance') AS in_maintenance
FROM sightings
WHERE door_id IS NOT NULL
GROUP BY door_id
