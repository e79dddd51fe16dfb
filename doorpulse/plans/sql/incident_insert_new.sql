SELECT * FROM incident_events
UNION ALL
SELECT field['incident_id'], field['event_time']::TIMESTAMP, field['door_id'], field['country_id'],
       field['alert_type_id'], field['door_type'], field['usage_scenario'], field['installation_environment'],
           upload_date
FROM ${delivered_rows}
WHERE table_name = 'incident_events' AND reason IS NULL
  AND field['incident_id'] NOT IN (SELECT incident_id FROM incident_events)
QUALIFY line_id = min(line_id) OVER (PARTITION BY key_parts)
