WITH registered AS (
    SELECT country_id, door_type, usage_scenario, installation_environment, count(*) AS doors,
           count(*) FILTER (door_id IN (SELECT door_id FROM ${log_rows})) AS reporting
    FROM doors_registry
    GROUP BY 1, 2, 3, 4
)
SELECT country_id, door_type, usage_scenario, installation_environment, installed_doors,
       coalesce(doors, 0) AS registered_doors, coalesce(reporting, 0) AS reporting_doors,
       registered_doors / nullif(installed_doors, 0) AS registered_share
FROM installed_base FULL JOIN registered USING (country_id, door_type, usage_scenario, installation_environment)
