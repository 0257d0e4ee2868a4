WITH visits AS (
  SELECT id, close_approach_date AS time FROM space_objects
  WHERE id IS NOT NULL AND time IS NOT NULL
  UNION
  SELECT id, close_approach_date FROM valid_approaches
)
SELECT
  id, count(*) AS visit_count, min(time) AS first_visit, max(time) AS last_visit,
  min(gap) AS shortest_gap_days, median(gap) AS median_gap_days, max(gap) AS longest_gap_days
FROM (
  SELECT *, epoch(time - lag(time) OVER (PARTITION BY id ORDER BY time)) / 86400 AS gap FROM visits
)
GROUP BY id
HAVING count(*) > 1
