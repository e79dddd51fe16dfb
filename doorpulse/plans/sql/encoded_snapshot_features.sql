WITH snapshots AS MATERIALIZED (
    SELECT *, ['door_type=' || door_type, 'usage_scenario=' || usage_scenario,
        'maintenance_type=' || maintenance_type] AS held
    FROM ${labeled_daily_snapshots}
), names AS (
    SELECT unnest(held) AS feature_name, unnest([-2, -1, 0]) AS place
    FROM snapshots WHERE cutoff_time = TIMESTAMP '2025-01-01 23:59:59'
    UNION
    SELECT unnest(['total_ops', 'temp_max', 'torque_mean', 'emergency_stops', 'number_of_past_failures',
        'recent_failures']),
           unnest([1, 2, 3, 4, 5, 6])
)
SELECT door_id, (row_number() OVER (PARTITION BY door_id ORDER BY place, feature_name) - 1)::INT AS feature_index,
       feature_name,
       CASE WHEN place <= 0 THEN list_contains(held, feature_name)::DOUBLE
            ELSE [total_ops, temp_max, torque_mean, emergency_stops, number_of_past_failures, recent_failures][place]
       END AS feature_value
FROM snapshots, names
WHERE cutoff_time = TIMESTAMP '2025-01-03 23:59:59'
