SELECT feed_date, count(*) AS entry_count FROM current_entries GROUP BY feed_date
