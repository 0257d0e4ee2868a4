WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, fetch_id) AS n FROM risk_raw
), asked AS (
  SELECT DISTINCT id, CASE
    WHEN id IN (SELECT id FROM numbered WHERE n = 1 AND status = 200 AND body IS NOT NULL) THEN 1
    ELSE 2
  END AS n
  FROM numbered_entries
  WHERE is_sentry_object
)
SELECT id, asked.n AS attempts, fetch_id, status, length(body)::INT AS body_length
FROM asked LEFT JOIN numbered USING (id, n)
