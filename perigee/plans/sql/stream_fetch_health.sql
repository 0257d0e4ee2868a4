SELECT
  source,
  date_trunc('hour', fetched_at) AS hour_start,
  count(*) AS responses,
  count(*) FILTER (status IS NULL) AS timeouts,
  count(*) FILTER (status = 429) AS throttled,
  count(*) FILTER (status NOT IN (200, 429)) AS other_errors,
  count(*) FILTER (status = 200 AND coalesce(body, '') = '') AS empty_bodies,
  (timeouts + throttled + other_errors + empty_bodies) / responses AS failure_share
FROM (
  SELECT 'feed' AS source, fetched_at, status, body FROM feed_raw
  UNION ALL
  SELECT 'risk', fetched_at, status, body FROM risk_raw
)
GROUP BY source, hour_start
