WITH doors AS (
    SELECT registry.country_id, door_id, count(*) FILTER (safety_related = 'Y') AS safety_incidents,
           count(*) AS incidents, max(event_time) AS last_incident_time
    FROM ${failures} JOIN doors_registry registry USING (door_id) LEFT JOIN alert_types USING (alert_type_id)
    GROUP BY ALL
)
SELECT country_id,
       (row_number() OVER (PARTITION BY country_id ORDER BY safety_incidents DESC, incidents DESC, door_id))::INT
           AS priority,
       door_id, safety_incidents, incidents, last_incident_time
FROM doors
QUALIFY priority <= 10
