SELECT
  close_approach_date::DATE AS date,
  count(*) AS asteroid_count,
  count(*) FILTER (is_potentially_hazardous_asteroid) AS hazardous_count,
  min(miss_distance_kilometers) AS closest_km,
  max(relative_velocity_km_per_hour) AS fastest_km_per_hour
FROM valid_approaches
GROUP BY 1
