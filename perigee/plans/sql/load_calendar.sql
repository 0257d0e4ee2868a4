WITH calendar AS (
  SELECT unnest(generate_series(DATE '2023-01-01', max(feed_date), INTERVAL 1 DAY))::DATE AS day
  FROM (SELECT feed_date FROM feed_raw UNION SELECT feed_date FROM space_objects)
), states AS (
  SELECT day, CASE
    WHEN day IN (SELECT feed_date FROM space_objects) THEN 'stored'
    WHEN day IN (SELECT feed_date FROM current_entries) THEN 'landed'
    WHEN day IN (SELECT feed_date FROM feed_documents WHERE fault IS NULL) THEN 'empty'
    WHEN day IN (SELECT feed_date FROM feed_raw) THEN 'failed'
    ELSE 'unfetched'
  END AS state
  FROM calendar
), runs AS (
  SELECT *, sum(starts_run::INT) OVER (ORDER BY day) AS run
  FROM (SELECT *, state IS DISTINCT FROM lag(state) OVER (ORDER BY day) AS starts_run FROM states)
)
SELECT min(day) AS first_day, max(day) AS last_day, count(*)::INT AS day_count, state
FROM runs
GROUP BY run, state
