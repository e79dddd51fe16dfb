SELECT log_name, event_date, door_id, event_time, motor_command, cycle_counter, motor_torque, motor_temperature,
       motor_current, vibration_level, emergency_stop_activated, active::INT AS sensor_activated
FROM ${readings}
