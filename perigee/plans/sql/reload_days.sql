WITH written AS (
  SELECT * FROM stored_rows
  WHERE feed_date NOT IN (SELECT feed_date FROM feed_documents WHERE fault IS NULL)
  UNION ALL BY NAME
  SELECT * FROM loaded_rows
)
{control_totals written}
