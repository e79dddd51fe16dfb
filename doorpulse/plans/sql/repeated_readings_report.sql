WITH times AS (SELECT log_name, door_id, event_time, count(*) AS n FROM ${readings} GROUP BY ALL),
variants AS (
    SELECT log_name, door_id, count(*) AS different
    FROM (SELECT DISTINCT * EXCLUDE (upload_date) FROM ${readings})
    GROUP BY ALL
)
SELECT log_name, door_id, sum(n)::BIGINT AS readings, readings - count(*) AS repeated_time_rows,
       readings - different AS copied_rows, max(n) AS max_rows_at_one_time
FROM times JOIN variants USING (log_name, door_id)
GROUP BY log_name, door_id, different
HAVING max(n) > 1
