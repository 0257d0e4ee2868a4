WITH next_lookups AS (
  SELECT
    entry_id,
    e.id,
    CASE WHEN fetched_at <= received_at + INTERVAL 1 HOUR THEN {
      'fetch_id': fetch_id,
      'wait_seconds': (epoch_us(fetched_at) - epoch_us(received_at)) // 1000000,
      'ip': risk.ip,
      'energy': risk.energy
    } END AS found
  FROM (SELECT DISTINCT entry_id, id, received_at FROM numbered_entries WHERE is_sentry_object) AS e
  ASOF LEFT JOIN (
    SELECT * FROM valid_lookups QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY id, fetched_at)
  ) AS l ON e.id = l.id AND received_at <= fetched_at
)
SELECT entry_id, id, found.* FROM next_lookups
