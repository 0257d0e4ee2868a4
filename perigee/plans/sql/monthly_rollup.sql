SELECT
  ['month_body', 'month', 'body', 'all'][grouping(month, orbiting_body) + 1] AS level,
  month,
  orbiting_body,
  count(*) AS approach_count,
  count(DISTINCT id) AS object_count,
  count(*) FILTER (is_potentially_hazardous_asteroid) AS hazardous_count,
  count(*) FILTER (is_sentry_object) AS flagged_count,
  min(miss_distance_kilometers) AS closest_km,
  median(relative_velocity_km_per_sec) AS median_km_per_sec,
  max(estimated_diameter_max_km) AS largest_km
FROM (SELECT *, date_trunc('month', close_approach_date)::DATE AS month FROM kept_visits)
GROUP BY CUBE (month, orbiting_body)
HAVING count(*) > 0
