SELECT door_id, lag(event_time) OVER (PARTITION BY door_id ORDER BY event_time) AS gap_start, event_time AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours
FROM ${readings}
QUALIFY gap_hours > 48
