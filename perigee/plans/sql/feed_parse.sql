SELECT fetch_id, feed_date, page_id, fault AS reason, coalesce(len(entries), 0)::INT AS entry_count
FROM feed_documents
