SELECT id, risk FROM valid_lookups
QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC)
