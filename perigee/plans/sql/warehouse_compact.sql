SELECT
  table_name, feed_date, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
  rows_before - rows_after AS rows_removed
FROM (SELECT *, count(*) AS copies FROM stored_rows GROUP BY ALL)
GROUP BY table_name, feed_date
