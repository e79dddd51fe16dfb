WITH candidates AS (
    SELECT door_id, last_maintenance_date, maintenance_type, number_of_past_failures, days_since_last_failure,
           NULL::BIGINT AS line_id
    FROM maintenance_history
    UNION ALL
    SELECT field['door_id'], field['last_maintenance_date']::TIMESTAMP, field['maintenance_type'],
           field['number_of_past_failures']::INT, field['days_since_last_failure']::INT, line_id
    FROM ${delivered_rows}
    WHERE table_name = 'maintenance_history' AND reason IS NULL
)
SELECT * EXCLUDE (line_id),
       CASE WHEN line_id IS NULL THEN 'kept'
            WHEN door_id IN (SELECT door_id FROM maintenance_history) THEN 'updated' ELSE 'inserted' END AS merge_action
FROM candidates
QUALIFY row_number() OVER (PARTITION BY door_id ORDER BY last_maintenance_date DESC NULLS LAST,
    line_id DESC NULLS LAST) = 1
