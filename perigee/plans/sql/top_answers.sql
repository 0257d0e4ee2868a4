WITH best AS (
  SELECT 'closest' AS question, id, min(miss_distance_kilometers) AS value
  FROM miss_distance GROUP BY id
  UNION ALL
  SELECT 'fastest', id, max(relative_velocity_km_per_hour) FROM relative_velocity GROUP BY id
  UNION ALL SELECT 'largest', id, max(estimated_diameter_max_km) FROM estimated_size GROUP BY id
  UNION ALL SELECT 'most_energy', id, max(energy) FROM sentry_object GROUP BY id
), candidates AS (
  SELECT * FROM best JOIN (SELECT id, min(name) AS name FROM space_objects GROUP BY id) USING (id)
  WHERE value IS NOT NULL
  UNION ALL BY NAME
  SELECT 'busiest_day' AS question, close_approach_date::DATE AS date, count(*)::DOUBLE AS value
  FROM space_objects
  WHERE close_approach_date IS NOT NULL
  GROUP BY 2
)
SELECT
  question,
  row_number() OVER (
    PARTITION BY question ORDER BY if(question = 'closest', value, -value), date, id
  )::INT AS rank,
  date, id, name, value
FROM candidates
QUALIFY rank <= 10
