WITH states AS (
    SELECT *, NULL::DATE AS valid_from FROM doors_registry
    UNION ALL
    SELECT field['door_id'], field['country_id'], field['country_name'], field['door_type'], field['usage_scenario'],
           field['installation_environment'], field['customer_type'], field['context_criticality_id'], upload_date
    FROM ${delivered_rows}
    WHERE table_name = 'doors_registry' AND reason IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY key_parts, upload_date)
), changes AS (
    SELECT *, [country_id, country_name, door_type, usage_scenario, installation_environment, customer_type,
               context_criticality_id] AS state
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY door_id ORDER BY valid_from NULLS FIRST)
)
SELECT door_id, (row_number() OVER in_order)::INT AS version_no, * EXCLUDE (door_id, state),
       lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY door_id ORDER BY valid_from NULLS FIRST)
