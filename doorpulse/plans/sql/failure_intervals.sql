SELECT * FROM ${incident_neighbors}
UNION ALL BY NAME
SELECT door_id, (SELECT max(event_time) FROM ${failures}) AS event_time,
       CASE WHEN door_id LIKE 'G-%' THEN 'Garage Lifter' WHEN door_id LIKE 'I-%' THEN 'Industrial Roller'
            ELSE 'Pedestrian Slider' END AS door_type,
       'low' AS usage_scenario, 'Unknown' AS installation_environment
FROM maintenance_history
WHERE door_id NOT IN (SELECT door_id FROM ${failures})
