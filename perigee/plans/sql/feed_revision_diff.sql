WITH revisions AS (
  SELECT
    fetch_id AS newer,
    lag(fetch_id) OVER (PARTITION BY feed_date, page_id ORDER BY fetched_at, fetch_id) AS older
  FROM feed_documents
  WHERE fault IS NULL
  QUALIFY older IS NOT NULL
), listed AS (
  SELECT
    fetch_id, id, close_approach_date, miss_distance_kilometers AS km,
    (name, is_potentially_hazardous_asteroid, is_sentry_object, orbiting_body, measures) AS content
  FROM feed_approaches
  QUALIFY 1 = row_number() OVER (
    PARTITION BY fetch_id, id, close_approach_date ORDER BY entry_position DESC, position DESC
  )
)
SELECT
  newer AS fetch_id, id, close_approach_date, older AS previous_fetch_id,
  CASE
    WHEN was.fetch_id IS NULL THEN 'added' WHEN now.fetch_id IS NULL THEN 'removed' ELSE 'changed'
  END AS change,
  was.km AS old_miss_km, now.km AS new_miss_km
FROM (SELECT * FROM revisions JOIN listed ON fetch_id = older) AS was
FULL JOIN (SELECT * FROM revisions JOIN listed ON fetch_id = newer) AS now
  USING (newer, older, id, close_approach_date)
WHERE was.content IS DISTINCT FROM now.content
