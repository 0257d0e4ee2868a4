-- All deliveries whose id is a whole number.
SELECT * FROM (SELECT * REPLACE ({whole_number id} AS id) FROM feed_entries) WHERE id IS NOT NULL
