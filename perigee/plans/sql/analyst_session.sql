SELECT
  id,
  count(*) FILTER (table_name = 'space_objects') AS link_rows,
  link_rows * count(*) FILTER (table_name = 'estimated_size') AS size_range_rows,
  max(close_approach_date) AS last_approach,
  min(miss_distance_kilometers) AS closest_km,
  max(relative_velocity_km_per_hour) AS fastest_km_per_hour,
  max(estimated_diameter_max_km) AS largest_km,
  max(energy) AS max_energy
FROM (FROM stored_rows UNION ALL BY NAME FROM loaded_rows)
WHERE id IS NOT NULL
GROUP BY id
HAVING link_rows > 0
