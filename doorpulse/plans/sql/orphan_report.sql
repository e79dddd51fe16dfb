WITH links(table_name, column_name, target) AS (
    VALUES ('pedestrian_operations_log', 'door_id', 'door'), ('industrial_operations_log', 'door_id', 'door'),
           ('garage_operations_log', 'door_id', 'door'), ('incident_events', 'door_id', 'door'),
           ('maintenance_history', 'door_id', 'door'), ('incident_events', 'alert_type_id', 'alert'),
           ('doors_registry', 'context_criticality_id', 'context'), ('doors_registry', 'installation_environment',
               'site')
), used(table_name, target, value) AS (
    SELECT log_name, 'door', door_id FROM ${log_rows}
    UNION ALL SELECT 'incident_events', 'door', door_id FROM incident_events
    UNION ALL SELECT 'maintenance_history', 'door', door_id FROM maintenance_history
    UNION ALL SELECT 'incident_events', 'alert', alert_type_id FROM incident_events
    UNION ALL SELECT 'doors_registry', 'context', context_criticality_id FROM doors_registry
    UNION ALL SELECT 'doors_registry', 'site', installation_environment FROM doors_registry
), known(target, value) AS (
    SELECT 'door', door_id FROM doors_registry
    UNION SELECT 'alert', alert_type_id FROM alert_types
    UNION SELECT 'context', context_criticality_id FROM context_criticality
    UNION SELECT 'site', environment_type FROM context_criticality
)
SELECT links.table_name, column_name, count(used.target) AS row_count,
       count(used.target) - count(used.value) AS null_rows,
       count(used.value) FILTER (known.value IS NULL) AS orphan_rows,
       count(DISTINCT used.value) FILTER (known.value IS NULL) AS orphan_values
FROM links
LEFT JOIN used ON used.table_name = links.table_name AND used.target = links.target
LEFT JOIN known ON known.target = used.target AND known.value = used.value
GROUP BY 1, 2
