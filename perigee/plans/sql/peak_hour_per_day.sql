WITH spans AS (
  SELECT time, count(*) OVER (
    ORDER BY time RANGE BETWEEN CURRENT ROW AND INTERVAL '59 minutes 59.999999 seconds' FOLLOWING
  ) AS held
  FROM (SELECT DISTINCT id, close_approach_date AS time FROM space_objects)
  WHERE id IS NOT NULL AND time IS NOT NULL
)
SELECT
  time::DATE AS date, first(time ORDER BY held DESC, time) AS window_start,
  max(held) AS window_visits, count(*) AS day_visits
FROM spans
GROUP BY 1
