WITH assessed AS (
  SELECT a.feed_date, a.id, coalesce(on_arrival.risk, latest.risk) AS risk
  FROM (SELECT feed_date, id, received_at FROM valid_approaches WHERE is_sentry_object) AS a
  ASOF LEFT JOIN (
    SELECT * FROM valid_lookups QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY id, fetched_at)
  ) AS on_arrival ON a.id = on_arrival.id AND received_at >= fetched_at
  LEFT JOIN latest_assessments AS latest ON a.id = latest.id
)
SELECT if(risk IS NULL, 'waiting', 'loaded') AS state, feed_date, id, risk.* FROM assessed
UNION ALL BY NAME
SELECT 'loaded' AS state, * FROM sentry_object
