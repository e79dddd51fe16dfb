SELECT registry.door_type, registry.usage_scenario, maintenance_type, count(DISTINCT registry.door_id) AS door_count,
       count(DISTINCT i.door_id) AS failed_doors, count(incident_id) AS incidents,
       incidents / door_count AS incidents_per_door,
       avg(i.days_to_next_failure) AS mean_gap_days, median(i.days_to_next_failure) AS median_gap_days
FROM doors_registry registry
LEFT JOIN maintenance_history m ON m.door_id = registry.door_id
LEFT JOIN ${incident_neighbors} i ON i.door_id = registry.door_id
GROUP BY 1, 2, 3
