SELECT *, lead(close_approach_date) OVER (
  PARTITION BY orbiting_body ORDER BY close_approach_date
) AS broken_at
FROM (
  SELECT
    orbiting_body, close_approach_date, id, name, miss_distance_kilometers,
    min(miss_distance_kilometers) OVER (
      PARTITION BY orbiting_body ORDER BY close_approach_date, miss_distance_kilometers, id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_record_km
  FROM kept_visits
  WHERE orbiting_body IS NOT NULL AND miss_distance_kilometers IS NOT NULL
)
WHERE previous_record_km IS NULL OR miss_distance_kilometers < previous_record_km
