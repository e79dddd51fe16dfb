WITH sides AS (
    SELECT log_name, event_time::DATE AS event_date, false AS is_new FROM ${log_rows}
    UNION ALL
    SELECT table_name, field['event_time']::TIMESTAMP::DATE, true
    FROM ${delivered_rows}
    WHERE table_name LIKE '%operations_log' AND reason IS NULL
)
SELECT log_name, event_date, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_appended,
       count(*) AS rows_after
FROM sides
GROUP BY ALL
