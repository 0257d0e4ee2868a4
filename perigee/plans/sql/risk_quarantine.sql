SELECT fetch_id, id, reason, field FROM checked_lookups WHERE reason IS NOT NULL
