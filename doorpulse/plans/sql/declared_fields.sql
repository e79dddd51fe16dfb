-- The delivered fields of warehouse tables, with each column's declaration and the value that fits its type.
SELECT *,
       CASE WHEN CASE
           WHEN column_name IN ('event_time', 'last_maintenance_date') THEN is_time
           WHEN column_name IN ('encoder_position', 'cycle_counter', 'number_of_past_failures',
                                'days_since_last_failure', 'failed_next_30_days', 'estimated_cycles_day',
                                'installed_doors')
               THEN is_digits AND try_cast(value AS INT) IS NOT NULL
           WHEN column_name IN ('encoder_speed', 'motor_torque', 'motor_temperature', 'motor_current',
                                'vibration_level', 'days_to_next_failure') THEN is_number
           WHEN regexp_matches(column_name, '_(activated|active|detected|blocked|triggered)$')
               THEN lower(value) IN ('true', 'false', '1', '0')
           ELSE true
       END THEN value END AS fitting,
       column_name IN ('event_time', 'door_id', 'incident_id', 'alert_type_id', 'last_maintenance_date',
                       'maintenance_type', 'alert_type', 'technical_severity', 'environment_type',
                       'risk_factor_id', 'risk_factor', 'installed_doors')
           OR (table_name IN ('doors_registry', 'installed_base') AND column_name IN ('country_id', 'door_type'))
           OR (table_name IN ('context_criticality', 'door_type_usage_catalog') AND column_no <= 3) AS mandatory,
       CASE WHEN table_name LIKE '%operations_log' THEN false
            WHEN table_name = 'door_type_usage_catalog' THEN column_no <= 3
            WHEN table_name = 'installed_base' THEN column_no IN (1, 3, 4, 5)
            ELSE column_no = 1 END AS in_key,
       CASE WHEN column_name IN ('country_id', 'safety_related') THEN 10
            WHEN column_name IN ('alert_type_id', 'context_criticality_id', 'risk_factor_id') THEN 20
            WHEN column_name IN ('door_id', 'incident_id') THEN 50
            WHEN table_name LIKE '%operations_log' OR table_name = 'incident_events' THEN NULL
            WHEN column_name IN ('usage_scenario', 'customer_type', 'maintenance_type', 'technical_severity',
                                 'potential_operational_impact', 'criticality_level', 'sla_category',
                                 'operational_complexity', 'maintenance_intensity', 'risk_dimension') THEN 50
            WHEN column_name IN ('country_name', 'door_type', 'installation_environment', 'alert_type',
                                 'environment_type', 'risk_factor') THEN 100
            WHEN column_name = 'description' THEN 255 END AS max_length
FROM ${delivered_fields}
WHERE table_name IN ('pedestrian_operations_log', 'industrial_operations_log', 'garage_operations_log',
                     'incident_events', 'doors_registry', 'maintenance_history', 'alert_types',
                     'context_criticality', 'door_type_usage_catalog', 'risk_factors', 'installed_base')
