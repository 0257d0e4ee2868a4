SELECT id, feed_date, close_approach_date::DATE AS date FROM space_objects
