SELECT 'space_objects' AS table_name, feed_date, * EXCLUDE (feed_date) FROM space_objects
UNION ALL BY NAME SELECT 'estimated_size' AS table_name, * FROM estimated_size
UNION ALL BY NAME SELECT 'relative_velocity' AS table_name, * FROM relative_velocity
UNION ALL BY NAME SELECT 'miss_distance' AS table_name, * FROM miss_distance
UNION ALL BY NAME SELECT 'sentry_object' AS table_name, * FROM sentry_object
