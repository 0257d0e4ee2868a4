SELECT entry_id, position, feed_date, id, risk.*
FROM valid_approaches JOIN latest_assessments USING (id)
WHERE is_sentry_object
