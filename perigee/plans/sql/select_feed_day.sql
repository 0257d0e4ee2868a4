SELECT fetch_id, entry_position, feed_date, id, name FROM current_entries
