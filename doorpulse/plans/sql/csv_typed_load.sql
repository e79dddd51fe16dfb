SELECT field['event_time']::TIMESTAMP AS event_time, field['door_id'] AS door_id, field['door_type'] AS door_type,
       field['usage_scenario'] AS usage_scenario, field['motor_command'] AS motor_command,
       field['encoder_position']::INT AS encoder_position, field['encoder_speed']::DOUBLE AS encoder_speed,
       field['motor_torque']::DOUBLE AS motor_torque, field['motor_temperature']::DOUBLE AS motor_temperature,
       field['emergency_stop_activated']::BOOLEAN AS emergency_stop_activated,
       field['cycle_counter']::INT AS cycle_counter, field['motor_current']::DOUBLE AS motor_current,
       field['vibration_level']::DOUBLE AS vibration_level,
       field['industrial_radar_detected']::BOOLEAN AS industrial_radar_detected,
       field['inductive_loop_triggered']::BOOLEAN AS inductive_loop_triggered,
       field['photoelectric_barrier_blocked']::BOOLEAN AS photoelectric_barrier_blocked,
       field['infrared_curtain_triggered']::BOOLEAN AS infrared_curtain_triggered,
       field['bottom_sensitive_edge_triggered']::BOOLEAN AS bottom_sensitive_edge_triggered,
       field['anti_fall_triggered']::BOOLEAN AS anti_fall_triggered
FROM ${delivered_rows}
WHERE table_name = 'industrial_operations_log' AND reason IS NULL
