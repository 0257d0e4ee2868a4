SELECT fetch_id, id, fetched_at, attempt, risk FROM checked_lookups WHERE reason IS NULL
