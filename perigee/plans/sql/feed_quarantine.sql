SELECT
  fetch_id, feed_date, page_id, status, fault AS reason,
  bool_or(fault IS NULL) OVER (PARTITION BY feed_date, page_id) AS recovered
FROM feed_documents
QUALIFY fault IS NOT NULL
