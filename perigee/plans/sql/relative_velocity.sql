SELECT id, COLUMNS('^relative_velocity_'), feed_date FROM current_approaches
