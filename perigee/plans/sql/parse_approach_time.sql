SELECT entry_id, position, approach.close_approach_date_full, close_approach_date AS approach_time
FROM ({check_approaches feed_entries})
