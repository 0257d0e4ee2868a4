WITH candidates AS (
  SELECT 'closest' AS question, id, name, close_approach_date, miss_distance_kilometers AS value
  FROM current_approaches
  UNION
  SELECT 'fastest', id, name, close_approach_date, relative_velocity_km_per_hour
  FROM current_approaches
  UNION
  SELECT 'largest', id, name, close_approach_date, estimated_diameter_max_km FROM current_approaches
  UNION
  SELECT 'most_energy', id, name, close_approach_date, risk.energy
  FROM current_approaches JOIN latest_assessments USING (id)
  WHERE is_sentry_object
)
SELECT
  question,
  row_number() OVER (
    PARTITION BY question
    ORDER BY if(question = 'closest', value, -value), close_approach_date, id, name
  )::INT AS rank,
  id, name, close_approach_date, value
FROM candidates
WHERE value IS NOT NULL
QUALIFY rank <= 10
