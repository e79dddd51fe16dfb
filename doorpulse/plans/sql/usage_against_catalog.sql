SELECT door_id, count(*) AS counted_days, avg(counter_cycles) AS avg_cycles_per_day, estimated_cycles_day,
       sum((counter_cycles > estimated_cycles_day)::INT)::BIGINT AS days_over_estimate,
       avg(counter_cycles) / nullif(estimated_cycles_day, 0) AS usage_ratio
FROM ${daily_door_usage}
LEFT JOIN doors_registry USING (door_id)
LEFT JOIN door_type_usage_catalog USING (door_type, usage_scenario, installation_environment)
WHERE counter_cycles IS NOT NULL
GROUP BY door_id, estimated_cycles_day
