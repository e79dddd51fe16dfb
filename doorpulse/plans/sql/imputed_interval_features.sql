WITH dataset AS MATERIALIZED (FROM ${failure_modeling_dataset}),
history AS (FROM dataset WHERE days_to_next_failure IS NOT NULL),
modes AS (
    SELECT name, value
    FROM history UNPIVOT (value FOR name IN (door_type, usage_scenario, installation_environment, maintenance_type))
    GROUP BY name, value
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) = 1
)
SELECT door_id, incident_id, days_to_next_failure IS NOT NULL AS is_history,
       coalesce(motor_temp_mean, (SELECT median(motor_temp_mean) FROM history)) AS motor_temp_mean,
       coalesce(motor_temp_max, (SELECT median(motor_temp_max) FROM history)) AS motor_temp_max,
       coalesce(motor_torque_mean, (SELECT median(motor_torque_mean) FROM history)) AS motor_torque_mean,
       coalesce(motor_torque_max, (SELECT median(motor_torque_max) FROM history)) AS motor_torque_max,
       coalesce(emergency_stops_count, (SELECT median(emergency_stops_count) FROM history)) AS emergency_stops_count,
       coalesce(photocell_blocks_count, (SELECT median(photocell_blocks_count) FROM history)) AS photocell_blocks_count,
       coalesce(number_of_past_failures, (SELECT median(number_of_past_failures) FROM history))
           AS number_of_past_failures,
       coalesce(door_type, (SELECT value FROM modes WHERE name = 'door_type')) AS door_type,
       coalesce(usage_scenario, (SELECT value FROM modes WHERE name = 'usage_scenario')) AS usage_scenario,
       coalesce(installation_environment, (SELECT value FROM modes WHERE name = 'installation_environment'))
           AS installation_environment,
       coalesce(maintenance_type, (SELECT value FROM modes WHERE name = 'maintenance_type')) AS maintenance_type
FROM dataset
