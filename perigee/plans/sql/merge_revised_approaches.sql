WITH revised AS (
  SELECT
    id, name, absolute_magnitude, is_potentially_hazardous_asteroid, is_sentry_object,
    close_approach_date, orbiting_body, feed_date
  FROM current_approaches
  QUALIFY 1 = row_number() OVER (
    PARTITION BY id, close_approach_date
    ORDER BY fetched_at DESC, fetch_id DESC, entry_position DESC, position DESC
  )
)
SELECT *, 'kept' AS action FROM space_objects ANTI JOIN revised USING (id, close_approach_date)
UNION ALL SELECT *, 'replaced' FROM revised SEMI JOIN space_objects USING (id, close_approach_date)
UNION ALL SELECT *, 'inserted' FROM revised ANTI JOIN space_objects USING (id, close_approach_date)
