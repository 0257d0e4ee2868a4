WITH complete AS (
  SELECT feed_date
  FROM (
    SELECT feed_date, count(*) AS n FROM stored_rows
    WHERE table_name <> 'sentry_object'
    GROUP BY feed_date, table_name
  )
  GROUP BY feed_date
  HAVING count(*) = 4 AND min(n) = max(n)
), actions AS (
  SELECT feed_date, CASE
    WHEN feed_date IN (SELECT feed_date FROM complete) THEN 'kept'
    WHEN feed_date NOT IN (SELECT feed_date FROM feed_documents WHERE fault IS NULL) THEN 'pending'
    WHEN feed_date IN (SELECT feed_date FROM stored_rows) THEN 'repaired'
    ELSE 'loaded'
  END AS action
  FROM (SELECT feed_date FROM stored_rows UNION SELECT feed_date FROM feed_raw)
), afterwards AS (
  SELECT feed_date, table_name FROM stored_rows JOIN actions USING (feed_date)
  WHERE action IN ('kept', 'pending')
  UNION ALL
  SELECT feed_date, table_name FROM loaded_rows JOIN actions USING (feed_date)
  WHERE action IN ('repaired', 'loaded')
)
SELECT
  feed_date,
  action,
  count(*) FILTER (table_name = 'space_objects') AS space_objects_rows,
  count(*) FILTER (table_name = 'estimated_size') AS estimated_size_rows,
  count(*) FILTER (table_name = 'relative_velocity') AS relative_velocity_rows,
  count(*) FILTER (table_name = 'miss_distance') AS miss_distance_rows,
  count(*) FILTER (table_name = 'sentry_object') AS sentry_object_rows
FROM actions LEFT JOIN afterwards USING (feed_date)
GROUP BY feed_date, action
