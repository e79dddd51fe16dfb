SELECT *, event_time::DATE AS event_date
FROM ${log_rows}
WHERE door_id IS NOT NULL AND event_time IS NOT NULL
