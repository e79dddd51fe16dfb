SELECT incident_id, event_time, i.door_id, alert_type, technical_severity, safety_related,
       registry.door_id IS NOT NULL AS is_registered, criticality_level, sla_category
FROM incident_events i
LEFT JOIN alert_types USING (alert_type_id)
LEFT JOIN doors_registry registry ON registry.door_id = i.door_id
LEFT JOIN context_criticality USING (context_criticality_id)
