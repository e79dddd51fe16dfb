WITH manifest AS (
    SELECT unnest(['pedestrian_operations_log', 'industrial_operations_log', 'garage_operations_log', 'incident_events',
                   'doors_registry', 'maintenance_history', 'alert_types', 'context_criticality',
                   'door_type_usage_catalog', 'risk_factors', 'installed_base']) AS table_name
), headers AS (
    SELECT table_name, max(len(string_split(line_text, ',')))::INT AS file_columns
    FROM landing_lines WHERE line_no = 1 GROUP BY table_name
)
SELECT table_name, file_columns,
       CASE WHEN file_columns IS NULL THEN 'missing' WHEN bool_or(flaw = 'surplus_fields') THEN 'failed' END AS trouble,
       count(line_id) AS file_rows, count(*) FILTER (reason = 'empty_row') AS empty_rows,
       count(*) FILTER (reason = 'missing_mandatory') AS dropped_rows,
       count(key_parts) FILTER (reason IS NULL)
           > count(DISTINCT key_parts) FILTER (reason IS NULL AND list_count(key_parts) = len(key_parts)) AS broken_key
FROM manifest LEFT JOIN headers USING (table_name) LEFT JOIN ${delivered_rows} USING (table_name)
GROUP BY 1, 2
