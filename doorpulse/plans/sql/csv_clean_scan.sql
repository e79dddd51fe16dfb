SELECT field['door_id'] AS door_id, field['country_id'] AS country_id, field['country_name'] AS country_name,
       field['door_type'] AS door_type, field['usage_scenario'] AS usage_scenario,
       field['installation_environment'] AS installation_environment, field['customer_type'] AS customer_type,
       field['context_criticality_id'] AS context_criticality_id
FROM ${delivered_rows}
WHERE table_name = 'doors_registry' AND flaw IS NULL
