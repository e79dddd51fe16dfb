SELECT door_id, recent_failures FROM ${database_load_and_query} WHERE recent_failures > 0
