-- The right joins keep the columns of a log without rows.
WITH cells AS (
    SELECT 'pedestrian_operations_log' AS log_name, column_name, value, upload_date
    FROM (FROM pedestrian_operations_log RIGHT JOIN (SELECT 1) ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        encoder_position, encoder_speed, motor_torque, motor_temperature, cycle_counter, vibration_level))
    UNION ALL
    SELECT 'industrial_operations_log', column_name, value, upload_date
    FROM (FROM industrial_operations_log RIGHT JOIN (SELECT 1) ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        encoder_position, encoder_speed, motor_torque, motor_temperature, cycle_counter, motor_current,
            vibration_level))
    UNION ALL
    SELECT 'garage_operations_log', column_name, value, upload_date
    FROM (FROM garage_operations_log RIGHT JOIN (SELECT 1) ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        encoder_position, encoder_speed, motor_torque, motor_temperature))
)
SELECT log_name, column_name, count(value) AS value_count, count(upload_date) - count(value) AS null_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM cells
GROUP BY ALL
