SELECT if(risk IS NULL, 'waiting', 'loaded') AS state, feed_date, id, risk.*
FROM current_approaches LEFT JOIN latest_assessments USING (id)
WHERE is_sentry_object
