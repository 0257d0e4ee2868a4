WITH dated AS (
  SELECT *, close_approach_date::DATE AS date, min(date) OVER (PARTITION BY id) AS first_date
  FROM space_objects
  WHERE close_approach_date IS NOT NULL
), days AS (
  SELECT
    date,
    count(close_approach_date) AS approach_count,
    count(*) FILTER (is_potentially_hazardous_asteroid) AS hazardous_count,
    count(DISTINCT id) FILTER (first_date = date) AS new_objects
  FROM (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM dated
  )
  LEFT JOIN dated USING (date)
  GROUP BY date
)
SELECT
  *,
  sum(new_objects) OVER (ORDER BY date)::BIGINT AS objects_so_far,
  avg(approach_count) OVER (ORDER BY date ROWS 6 PRECEDING) AS mean_7_days
FROM days
