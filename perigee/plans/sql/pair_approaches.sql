SELECT entry_id, position, raw_id AS id, raw_name AS name, approach.close_approach_date
FROM ({check_approaches feed_entries})
