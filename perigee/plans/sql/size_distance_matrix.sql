SELECT
  coalesce((size >= 25)::INT + (size >= 140)::INT + (size >= 1000)::INT, -1) AS size_band,
  coalesce((lunar >= 1)::INT + (lunar >= 10)::INT + (lunar >= 50)::INT, -1) AS distance_band,
  count(*) AS approach_count,
  count(DISTINCT id) AS object_count,
  count(*) FILTER (is_potentially_hazardous_asteroid) AS hazardous_count,
  count(*) / (SELECT count(*) FROM kept_visits) AS share
FROM (
  SELECT *, estimated_diameter_meters_max AS size, miss_distance_lunar AS lunar FROM kept_visits
)
GROUP BY size_band, distance_band
