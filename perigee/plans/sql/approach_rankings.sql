SELECT
  id, close_approach_date, name,
  miss_distance_kilometers, relative_velocity_km_per_hour, estimated_diameter_max_km,
  CASE WHEN miss_distance_kilometers IS NOT NULL
    THEN rank() OVER (ORDER BY miss_distance_kilometers NULLS LAST) END AS distance_rank,
  CASE WHEN relative_velocity_km_per_hour IS NOT NULL
    THEN rank() OVER (ORDER BY relative_velocity_km_per_hour DESC NULLS LAST) END AS speed_rank,
  CASE WHEN estimated_diameter_max_km IS NOT NULL
    THEN rank() OVER (ORDER BY estimated_diameter_max_km DESC NULLS LAST) END AS size_rank
FROM kept_visits
