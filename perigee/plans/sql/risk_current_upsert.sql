WITH started AS (
  SELECT DISTINCT ON (id) id, feed_date, * EXCLUDE (id, feed_date)
  FROM sentry_object
  WHERE id IS NOT NULL
  ORDER BY ALL DESC NULLS LAST
), decided AS (
  SELECT id, risk, reason
  FROM checked_lookups
  WHERE reason IS NULL OR reason = 'no_summary' AND json_type(document, '$.removed') <> 'NULL'
  QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC)
)
SELECT * EXCLUDE (feed_date), 'kept' AS action FROM started ANTI JOIN decided USING (id)
UNION ALL
SELECT id, risk.*, if(id IN (SELECT id FROM started), 'updated', 'inserted')
FROM decided
WHERE reason IS NULL
