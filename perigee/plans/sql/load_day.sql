SELECT * FROM loaded_rows WHERE feed_date = DATE '2025-01-17'
