SELECT * REPLACE (
    CASE WHEN cutoff_time + INTERVAL 30 DAY <= (SELECT max(event_time) FROM ${failures}) THEN will_fail END AS will_fail
)
FROM ${labeled_daily_snapshots}
