SELECT
  entry_id, id, neo_reference_id, name, nasa_jpl_url, absolute_magnitude_h,
  is_potentially_hazardous_asteroid, is_sentry_object, sentry_data, close_approach_data,
  links.self AS link_self,
  estimated_diameter.kilometers.estimated_diameter_min AS estimated_diameter_min_km,
  estimated_diameter.kilometers.estimated_diameter_max AS estimated_diameter_max_km,
  estimated_diameter.meters.estimated_diameter_min AS estimated_diameter_meters_min,
  estimated_diameter.meters.estimated_diameter_max AS estimated_diameter_meters_max,
  estimated_diameter.miles.estimated_diameter_min AS estimated_diameter_miles_min,
  estimated_diameter.miles.estimated_diameter_max AS estimated_diameter_miles_max,
  estimated_diameter.feet.estimated_diameter_min AS estimated_diameter_feet_min,
  estimated_diameter.feet.estimated_diameter_max AS estimated_diameter_feet_max
FROM feed_entries
