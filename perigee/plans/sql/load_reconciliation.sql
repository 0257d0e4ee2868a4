SELECT
  feed_date,
  id,
  count(*) FILTER (table_name = 'space_objects') AS space_objects_rows,
  count(*) FILTER (table_name = 'estimated_size') AS estimated_size_rows,
  count(*) FILTER (table_name = 'relative_velocity') AS relative_velocity_rows,
  count(*) FILTER (table_name = 'miss_distance') AS miss_distance_rows,
  count(*) FILTER (table_name = 'sentry_object') AS sentry_object_rows,
  count(*) FILTER (is_sentry_object) AS flagged_rows
FROM stored_rows
GROUP BY feed_date, id
HAVING space_objects_rows <> estimated_size_rows
  OR space_objects_rows <> relative_velocity_rows
  OR space_objects_rows <> miss_distance_rows
  OR sentry_object_rows <> flagged_rows
