SELECT log_name, column_name, coalesce(value, '(NULL)') AS category, count(*) AS row_count,
       row_number() OVER (PARTITION BY log_name, column_name ORDER BY row_count DESC, category) AS count_rank
FROM ${log_rows} UNPIVOT INCLUDE NULLS (value FOR column_name IN (door_type, usage_scenario, motor_command))
GROUP BY 1, 2, 3
