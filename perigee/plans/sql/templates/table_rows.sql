-- The rows that approaches give in the five tables; `risk` is the assessment, if there is one.
SELECT
  'space_objects' AS table_name, feed_date, id, name, absolute_magnitude,
  is_potentially_hazardous_asteroid, is_sentry_object, close_approach_date, orbiting_body
FROM {source}
UNION ALL BY NAME
SELECT 'estimated_size' AS table_name, feed_date, id, COLUMNS('^estimated_diameter_') FROM {source}
UNION ALL BY NAME
SELECT 'relative_velocity' AS table_name, feed_date, id, COLUMNS('^relative_velocity_')
FROM {source}
UNION ALL BY NAME
SELECT 'miss_distance' AS table_name, feed_date, id, COLUMNS('^miss_distance_') FROM {source}
UNION ALL BY NAME
SELECT 'sentry_object' AS table_name, feed_date, id, risk.*
FROM {source}
WHERE is_sentry_object AND risk IS NOT NULL
