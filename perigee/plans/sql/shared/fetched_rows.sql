-- What the five tables get when each request is answered by its first two recorded responses.
WITH answered AS (
  SELECT arg_min(fetch_id, attempt) AS fetch_id
  FROM feed_documents
  WHERE attempt <= 2 AND fault IS NULL
  GROUP BY feed_date, page_id
), looked_up AS (
  SELECT id, arg_min(risk, attempt) AS risk FROM valid_lookups WHERE attempt <= 2 GROUP BY id
), assessed AS (
  SELECT * FROM feed_approaches JOIN answered USING (fetch_id) LEFT JOIN looked_up USING (id)
)
{table_rows assessed}
