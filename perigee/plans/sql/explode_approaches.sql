SELECT
  entry_id, position, approach.close_approach_date_full, orbiting_body,
  unnest(approach.relative_velocity), unnest(approach.miss_distance)
FROM ({check_approaches feed_entries})
