SELECT
  id, name, absolute_magnitude, is_potentially_hazardous_asteroid, is_sentry_object,
  close_approach_date, orbiting_body, feed_date
FROM current_approaches
