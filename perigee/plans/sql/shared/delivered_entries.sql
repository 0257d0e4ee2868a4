SELECT DISTINCT ON (entry_id) * FROM feed_entries
