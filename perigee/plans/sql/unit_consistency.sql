SELECT
  table_name, id, feed_date,
  pair[1] AS column_name, pair[2] AS stored_value, pair[3] AS expected_value
FROM (
  SELECT table_name, id, feed_date, unnest([
    ('estimated_diameter_meters_min', estimated_diameter_meters_min, low / 0.001),
    ('estimated_diameter_meters_max', estimated_diameter_meters_max, high / 0.001),
    ('estimated_diameter_miles_min', estimated_diameter_miles_min, low / 1.609344),
    ('estimated_diameter_miles_max', estimated_diameter_miles_max, high / 1.609344),
    ('estimated_diameter_feet_min', estimated_diameter_feet_min, low / 0.0003048),
    ('estimated_diameter_feet_max', estimated_diameter_feet_max, high / 0.0003048),
    ('relative_velocity_km_per_hour', relative_velocity_km_per_hour, speed * 3600),
    ('relative_velocity_miles_per_hour', relative_velocity_miles_per_hour, speed * 3600 / 1.609344),
    ('miss_distance_astronomical', miss_distance_astronomical, distance / 149597870.7),
    ('miss_distance_lunar', miss_distance_lunar, distance / 384400),
    ('miss_distance_miles', miss_distance_miles, distance / 1.609344)
  ]) AS pair
  FROM (
    SELECT * RENAME (
      estimated_diameter_min_km AS low, estimated_diameter_max_km AS high,
      relative_velocity_km_per_sec AS speed, miss_distance_kilometers AS distance
    )
    FROM stored_rows
  )
)
WHERE abs(stored_value - expected_value) > 0.01 * abs(expected_value)
