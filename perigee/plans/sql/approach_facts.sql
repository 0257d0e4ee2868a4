WITH objects AS (
  SELECT *, if(count(*) OVER (PARTITION BY id, feed_date) = 1, id, NULL) AS sole_id
  FROM (SELECT DISTINCT * FROM space_objects)
), sole AS (
  SELECT * RENAME (id AS sole_id) FROM (SELECT DISTINCT * FROM stored_rows)
  QUALIFY count(*) OVER (PARTITION BY table_name, id, feed_date) = 1
)
SELECT
  id, feed_date, objects.* EXCLUDE (id, feed_date, sole_id),
  sizes.* LIKE 'estimated_diameter%',
  speeds.* LIKE 'relative_velocity%',
  distances.* LIKE 'miss_distance%',
  list_count([sizes.table_name, speeds.table_name, distances.table_name])::INT AS matched_tables
FROM objects
LEFT JOIN (FROM sole WHERE table_name = 'estimated_size') AS sizes USING (sole_id, feed_date)
LEFT JOIN (FROM sole WHERE table_name = 'relative_velocity') AS speeds USING (sole_id, feed_date)
LEFT JOIN (FROM sole WHERE table_name = 'miss_distance') AS distances USING (sole_id, feed_date)
