SELECT door_id,
       coalesce((m1 - avg(m1) OVER ()) / nullif(stddev_pop(m1) OVER (), 0), 0) AS z_avg_cycles_per_day,
       coalesce((m2 - avg(m2) OVER ()) / nullif(stddev_pop(m2) OVER (), 0), 0) AS z_peak_usage_cycles,
       coalesce((m3 - avg(m3) OVER ()) / nullif(stddev_pop(m3) OVER (), 0), 0) AS z_avg_motor_temp,
       coalesce((m4 - avg(m4) OVER ()) / nullif(stddev_pop(m4) OVER (), 0), 0) AS z_temp_variability,
       coalesce((m5 - avg(m5) OVER ()) / nullif(stddev_pop(m5) OVER (), 0), 0) AS z_sensor_activation_rate
FROM ${complete_behavior_metrics}
