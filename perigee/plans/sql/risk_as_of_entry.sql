SELECT entry_id, e.id, received_at, fetch_id, fetched_at, risk.ip, risk.energy, risk.ps_cum
FROM (SELECT DISTINCT entry_id, id, received_at FROM numbered_entries WHERE is_sentry_object) AS e
ASOF LEFT JOIN (
  SELECT * FROM valid_lookups QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY id, fetched_at)
) AS l ON e.id = l.id AND received_at >= fetched_at
