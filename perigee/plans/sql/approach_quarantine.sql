SELECT entry_id, position, feed_date, raw_id, reason FROM checked_approaches
WHERE reason IS NOT NULL
UNION ALL
SELECT entry_id, -1, feed_date, id, 'no_approach' FROM delivered_entries
WHERE coalesce(len(close_approach_data), 0) = 0
