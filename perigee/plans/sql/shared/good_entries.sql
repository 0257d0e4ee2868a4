-- The entries of all good responses.
SELECT *, unnest(from_json(entry_json, '{
  "id": "VARCHAR", "neo_reference_id": "VARCHAR", "name": "VARCHAR", "nasa_jpl_url": "VARCHAR",
  "links": {"self": "VARCHAR"}, "absolute_magnitude_h": "VARCHAR",
  "estimated_diameter": {
    "kilometers": {"estimated_diameter_min": "VARCHAR", "estimated_diameter_max": "VARCHAR"},
    "meters": {"estimated_diameter_min": "VARCHAR", "estimated_diameter_max": "VARCHAR"},
    "miles": {"estimated_diameter_min": "VARCHAR", "estimated_diameter_max": "VARCHAR"},
    "feet": {"estimated_diameter_min": "VARCHAR", "estimated_diameter_max": "VARCHAR"}},
  "is_potentially_hazardous_asteroid": "BOOLEAN", "is_sentry_object": "BOOLEAN",
  "sentry_data": "VARCHAR",
  "close_approach_data": [{
    "close_approach_date": "VARCHAR", "close_approach_date_full": "VARCHAR",
    "epoch_date_close_approach": "VARCHAR", "orbiting_body": "VARCHAR",
    "relative_velocity": {
      "kilometers_per_second": "VARCHAR", "kilometers_per_hour": "VARCHAR",
      "miles_per_hour": "VARCHAR"},
    "miss_distance": {
      "astronomical": "VARCHAR", "lunar": "VARCHAR", "kilometers": "VARCHAR",
      "miles": "VARCHAR"}}]}'))
FROM (
  SELECT
    fetch_id, feed_date, page_id, fetched_at, is_current,
    unnest(entries) AS entry_json,
    (generate_subscripts(entries, 1) - 1)::INT AS entry_position
  FROM feed_documents
)
