SELECT
  id, name, risk.ip, risk.energy, risk.ps_cum, risk.ip * risk.energy AS expected_energy,
  approach_count, closest_km, closest_at
FROM (
  SELECT
    id,
    arg_max(name, close_approach_date) AS name,
    count(*) AS approach_count,
    min(miss_distance_kilometers) AS closest_km,
    first(close_approach_date ORDER BY miss_distance_kilometers, close_approach_date)
      FILTER (miss_distance_kilometers IS NOT NULL) AS closest_at
  FROM kept_visits
  GROUP BY id
  HAVING bool_or(is_sentry_object)
)
JOIN latest_assessments USING (id)
ORDER BY expected_energy DESC NULLS LAST
