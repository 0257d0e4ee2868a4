SELECT id, COLUMNS('^estimated_diameter_'), feed_date FROM current_approaches
