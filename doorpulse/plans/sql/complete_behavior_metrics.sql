SELECT door_id, environment, avg_cycles_per_day::DOUBLE AS m1, peak_usage_cycles::DOUBLE AS m2,
       avg_motor_temp::DOUBLE AS m3, temp_variability::DOUBLE AS m4, sensor_activation_rate::DOUBLE AS m5
FROM ${door_behavior_metrics}
WHERE m1 + m2 + m3 + m4 + m5 IS NOT NULL
