WITH windowed AS (
    SELECT *, event_date + to_hours(hour(event_time) // 12 * 12 - unnest([0, 12, 24, 36])) AS window_start
    FROM ${readings}
)
SELECT door_id, window_start, window_start + INTERVAL 48 HOUR AS window_end, count(motor_torque) AS total_ops,
       max(motor_temperature) AS temp_max, avg(motor_torque) AS torque_mean,
       count(*) FILTER (emergency_stop_activated) AS emergency_stops
FROM windowed
GROUP BY door_id, window_start
