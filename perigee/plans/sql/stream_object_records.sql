SELECT
  id,
  first(name ORDER BY received_at DESC, entry_id DESC) AS name,
  count(*) AS approach_count,
  min(close_approach_date) AS first_approach,
  max(close_approach_date) AS last_approach,
  min(miss_distance_kilometers) AS closest_km,
  first(close_approach_date ORDER BY miss_distance_kilometers, close_approach_date)
    FILTER (miss_distance_kilometers IS NOT NULL) AS closest_at,
  max(relative_velocity_km_per_hour) AS fastest_km_per_hour
FROM valid_approaches
GROUP BY id
