SELECT
  entry_id,
  position,
  raw_measures[1] AS absolute_magnitude,
  raw_measures[2] AS estimated_diameter_min_km,
  raw_measures[3] AS estimated_diameter_max_km,
  raw_measures[4] AS estimated_diameter_meters_min,
  raw_measures[5] AS estimated_diameter_meters_max,
  raw_measures[6] AS estimated_diameter_miles_min,
  raw_measures[7] AS estimated_diameter_miles_max,
  raw_measures[8] AS estimated_diameter_feet_min,
  raw_measures[9] AS estimated_diameter_feet_max,
  raw_measures[10] AS relative_velocity_km_per_sec,
  raw_measures[11] AS relative_velocity_km_per_hour,
  raw_measures[12] AS relative_velocity_miles_per_hour,
  raw_measures[13] AS miss_distance_astronomical,
  raw_measures[14] AS miss_distance_lunar,
  raw_measures[15] AS miss_distance_kilometers,
  raw_measures[16] AS miss_distance_miles
FROM ({check_approaches feed_entries})
