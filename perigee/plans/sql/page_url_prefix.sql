SELECT entry_id, left(nasa_jpl_url, 55) AS prefix FROM feed_entries
