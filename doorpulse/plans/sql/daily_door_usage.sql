SELECT door_id, event_date, count(*) AS readings,
       count(*) FILTER (lower(motor_command) = 'open') AS open_cycles,
       max(cycle_counter) AS counter_cycles,
       count(*) FILTER (active) AS active_readings,
       count(*) FILTER (emergency_stop_activated) AS emergency_stops,
       avg(motor_temperature) AS avg_motor_temp, max(motor_temperature) AS max_motor_temp
FROM ${readings}
GROUP BY door_id, event_date
