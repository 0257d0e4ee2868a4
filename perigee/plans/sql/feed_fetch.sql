WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY feed_date, page_id ORDER BY fetched_at, fetch_id) AS n
  FROM feed_raw
), asked AS (
  SELECT feed_date, page_id, CASE WHEN status = 200 AND body IS NOT NULL THEN 1 ELSE 2 END AS n
  FROM numbered
  WHERE numbered.n = 1
)
SELECT
  feed_date, page_id, asked.n AS attempts, fetch_id, status,
  sha256(regexp_replace(body, 'api_key=[^&''" \t\n\r\f\v]*', 'api_key=***', 'g')) AS body_sha256
FROM asked LEFT JOIN numbered USING (feed_date, page_id, n)
