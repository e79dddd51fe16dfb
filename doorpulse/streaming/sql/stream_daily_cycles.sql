SELECT door_id, event_date, readings, open_cycles, counter_cycles FROM ${daily_door_usage}
