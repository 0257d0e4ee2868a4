SELECT entry_id, left(links.self, 36) AS prefix FROM feed_entries
