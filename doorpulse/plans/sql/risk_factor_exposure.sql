SELECT risk_factor_id, risk_factor, risk_dimension, count(DISTINCT registry.door_id) AS exposed_doors,
       count(DISTINCT i.door_id) AS failed_doors, count(incident_id) AS incidents,
       failed_doors / nullif(exposed_doors, 0) AS failed_share
FROM risk_factors
LEFT JOIN doors_registry registry USING (door_type, usage_scenario)
LEFT JOIN ${failures} i ON i.door_id = registry.door_id
GROUP BY 1, 2, 3
