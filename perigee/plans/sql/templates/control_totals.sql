SELECT
  table_name,
  feed_date,
  count(*) AS row_count,
  count(DISTINCT id) AS object_count,
  sum(coalesce(
    absolute_magnitude, estimated_diameter_max_km, relative_velocity_km_per_sec,
    miss_distance_kilometers, energy
  )) AS control_sum
FROM {source}
GROUP BY table_name, feed_date
