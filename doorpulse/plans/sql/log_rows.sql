SELECT 'pedestrian_operations_log' AS log_name, *,
       coalesce(motion_radar_detected OR pir_presence_detected OR presence_ir_active OR pressure_mat_activated
                OR safety_photocell_blocked OR infrared_curtain_triggered, false) AS active,
       active AS anomaly_active
FROM pedestrian_operations_log
UNION ALL BY NAME
SELECT 'industrial_operations_log' AS log_name, *,
       coalesce(industrial_radar_detected OR inductive_loop_triggered OR photoelectric_barrier_blocked
                OR infrared_curtain_triggered OR bottom_sensitive_edge_triggered OR anti_fall_triggered, false)
                    AS active,
       active AS anomaly_active
FROM industrial_operations_log
UNION ALL BY NAME
SELECT 'garage_operations_log' AS log_name, *,
       coalesce(safety_photocell_blocked OR sensitive_edge_triggered, false) AS active,
       coalesce(safety_photocell_blocked, false) AS anomaly_active
FROM garage_operations_log
