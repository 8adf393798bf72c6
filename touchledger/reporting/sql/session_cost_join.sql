SELECT * EXCLUDE (real_day, moment) FROM all_sessions
