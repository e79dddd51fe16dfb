SELECT door_id, will_fail, count(*) OVER (PARTITION BY will_fail) AS class_rows,
       count(*) OVER () / (class_rows * count(DISTINCT will_fail) OVER ()) AS sample_weight
FROM ${failure_snapshot}
