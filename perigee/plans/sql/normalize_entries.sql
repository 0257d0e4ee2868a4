SELECT
  entry_id, position, feed_date, id, name, absolute_magnitude, is_potentially_hazardous_asteroid,
  is_sentry_object, close_approach_date, orbiting_body,
  COLUMNS('^(estimated_diameter|relative_velocity|miss_distance)_')
FROM valid_approaches
