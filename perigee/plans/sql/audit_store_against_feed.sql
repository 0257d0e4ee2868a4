WITH counted AS (
  SELECT * EXCLUDE (is_expected), count_if(is_expected) AS wanted, count_if(NOT is_expected) AS held
  FROM (
    SELECT *, true AS is_expected FROM loaded_rows
    UNION ALL BY NAME SELECT *, false AS is_expected FROM stored_rows
  )
  GROUP BY ALL
), audited AS (
  SELECT DISTINCT
    unnest(['space_objects', 'estimated_size', 'relative_velocity', 'miss_distance']) AS table_name,
    feed_date
  FROM feed_documents
  WHERE fault IS NULL
)
SELECT
  table_name, feed_date,
  coalesce(sum(least(wanted, held)), 0)::BIGINT AS matched_rows,
  coalesce(sum(wanted), 0)::BIGINT - matched_rows AS missing_rows,
  coalesce(sum(held), 0)::BIGINT - matched_rows AS surplus_rows
FROM audited LEFT JOIN counted USING (table_name, feed_date)
GROUP BY table_name, feed_date
