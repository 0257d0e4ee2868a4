SELECT
  close_approach_date::DATE AS date,
  row_number() OVER (
    PARTITION BY date ORDER BY miss_distance_kilometers, close_approach_date, id
  )::INT AS rank,
  id, name, close_approach_date, miss_distance_kilometers, miss_distance_lunar
FROM kept_visits
WHERE miss_distance_kilometers IS NOT NULL
QUALIFY rank <= 3
