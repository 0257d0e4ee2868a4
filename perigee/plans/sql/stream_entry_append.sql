SELECT
  entry_id, position, feed_date, id, name, close_approach_date,
  estimated_diameter_max_km, relative_velocity_km_per_hour, miss_distance_kilometers
FROM valid_approaches
