SELECT
  id, objects.feed_date AS object_day, COLUMNS('^miss_distance_'),
  distances.feed_date AS distance_day
FROM space_objects AS objects JOIN miss_distance AS distances USING (id)
