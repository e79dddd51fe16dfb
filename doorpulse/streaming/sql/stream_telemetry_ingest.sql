SELECT table_name, file_name, count(*) - count(reason) AS stored_rows, count(reason) AS quarantined_rows,
       min(field['event_time']::TIMESTAMP) FILTER (reason IS NULL) AS first_event_time,
       max(field['event_time']::TIMESTAMP) FILTER (reason IS NULL) AS last_event_time
FROM ${delivered_rows}
WHERE table_name LIKE '%operations_log'
GROUP BY ALL
