SELECT id, fetch_id, fetched_at, risk.*, count(*) OVER (PARTITION BY id) AS valid_responses
FROM valid_lookups
QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC)
