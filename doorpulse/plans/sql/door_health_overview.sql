WITH failed AS (
    SELECT door_id, count(*) AS incidents,
           first(alert_type_id ORDER BY event_time DESC, incident_id DESC) AS last_alert_type_id
    FROM ${failures}
    GROUP BY door_id
), logged AS (
    SELECT door_id, count(*) AS readings, max(event_time) AS last_reading_time,
           first(motor_temperature ORDER BY event_time DESC, motor_temperature DESC)
               FILTER (motor_temperature IS NOT NULL) AS last_temperature
    FROM ${readings}
    GROUP BY door_id
)
SELECT door_id, country_id, door_type, sla_category, last_maintenance_date, maintenance_type,
       coalesce(incidents, 0) AS incidents, last_alert_type_id, coalesce(readings, 0) AS readings,
       last_reading_time, last_temperature
FROM doors_registry
LEFT JOIN context_criticality USING (context_criticality_id)
LEFT JOIN maintenance_history USING (door_id)
LEFT JOIN failed USING (door_id)
LEFT JOIN logged USING (door_id)
