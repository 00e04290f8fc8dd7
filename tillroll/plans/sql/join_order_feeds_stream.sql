SELECT * EXCLUDE (day) FROM matched_messages
