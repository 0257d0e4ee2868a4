SELECT 'space_objects' AS table_name, * FROM ({profile space_objects})
UNION ALL SELECT 'estimated_size', * FROM ({profile estimated_size})
UNION ALL SELECT 'relative_velocity', * FROM ({profile relative_velocity})
UNION ALL SELECT 'miss_distance', * FROM ({profile miss_distance})
UNION ALL SELECT 'sentry_object', * FROM ({profile sentry_object})
