SELECT *, CASE
  WHEN id NOT IN (SELECT id FROM risk_raw) THEN 'never_asked'
  WHEN assessed_at IS NULL THEN 'no_valid_answer'
  ELSE 'stale'
END AS reason
FROM (
  SELECT id, count(DISTINCT entry_id) AS flagged_entries, max(received_at) AS last_flagged_at
  FROM numbered_entries
  WHERE is_sentry_object
  GROUP BY id
)
LEFT JOIN (SELECT id, max(fetched_at) AS assessed_at FROM valid_lookups GROUP BY id) USING (id)
WHERE assessed_at IS NULL OR assessed_at < last_flagged_at
