WITH details AS (
  SELECT unnest(
    ['estimated_size', 'relative_velocity', 'miss_distance', 'sentry_object']
  ) AS detail_table
), counts AS (
  SELECT
    detail_table,
    id,
    count(*) FILTER (table_name = 'space_objects') AS n,
    count(*) FILTER (table_name = detail_table) AS m,
    id IS NOT NULL AND n > 0 AND m > 0 AS is_matched
  FROM details LEFT JOIN stored_rows ON table_name IN ('space_objects', detail_table)
  GROUP BY detail_table, id
)
SELECT
  detail_table,
  count(*) FILTER (is_matched) AS matched_ids,
  coalesce(sum(n * m) FILTER (is_matched), 0)::BIGINT AS joined_rows,
  coalesce(sum(n) FILTER (NOT is_matched), 0)::BIGINT AS unmatched_object_rows,
  coalesce(sum(m) FILTER (NOT is_matched), 0)::BIGINT AS unmatched_detail_rows,
  first(id ORDER BY n * m DESC, id) FILTER (is_matched) AS worst_id,
  max(n * m) FILTER (is_matched) AS worst_rows
FROM counts
GROUP BY detail_table
