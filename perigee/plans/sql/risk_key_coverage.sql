WITH summaries AS (
  SELECT *, date_trunc('month', fetched_at)::DATE AS month, count(*) OVER (PARTITION BY month) AS n
  FROM risk_documents
  WHERE fault IS NULL
)
SELECT
  month,
  item.key AS summary_key,
  count(DISTINCT fetch_id) AS present_count,
  count(DISTINCT fetch_id) FILTER (item.type <> 'NULL') AS filled_count,
  any_value(n) AS month_summaries,
  bool_or(list_contains(risk_fields, item.key)) AS is_stored
FROM summaries, json_each(summary) AS item
GROUP BY month, item.key
