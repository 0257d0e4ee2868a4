WITH started AS (
  SELECT
    id, name, absolute_magnitude, is_potentially_hazardous_asteroid, is_sentry_object, feed_date
  FROM space_objects
  WHERE id IS NOT NULL
  QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY
      feed_date DESC, close_approach_date DESC NULLS LAST, name DESC NULLS LAST,
      absolute_magnitude DESC NULLS LAST, is_potentially_hazardous_asteroid DESC NULLS LAST,
      is_sentry_object DESC NULLS LAST
  )
), seen AS (
  SELECT
    id, name, absolute_magnitude, is_potentially_hazardous_asteroid, is_sentry_object, feed_date
  FROM valid_approaches
  QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY received_at DESC, entry_id DESC)
)
SELECT *, 'kept' AS action FROM started ANTI JOIN seen USING (id)
UNION ALL SELECT *, 'updated' FROM seen SEMI JOIN started USING (id)
UNION ALL SELECT *, 'inserted' FROM seen ANTI JOIN started USING (id)
