SELECT
  fetch_id, entry_position, feed_date, page_id, id, neo_reference_id, name,
  nasa_jpl_url AS nasa_url, links.self AS link_self, is_potentially_hazardous_asteroid,
  is_sentry_object, coalesce(len(close_approach_data), 0)::INT AS approach_count
FROM good_entries
