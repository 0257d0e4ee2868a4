SELECT * FROM feed_approaches WHERE is_current
