SELECT id, COLUMNS('^miss_distance_'), feed_date FROM current_approaches
