SELECT
  entry_id, position, id, close_approach_date AS approach_time,
  coalesce(
    approach.close_approach_date <> strftime(approach_time, '%Y-%m-%d'), false
  ) AS date_differs,
  raw_epoch IS NOT NULL AND coalesce(
    ({whole_number raw_epoch})::HUGEINT - epoch_ms(approach_time) NOT BETWEEN 0 AND 59999, true
  ) AS epoch_differs,
  feed_date <> approach_time::DATE AS feed_day_differs
FROM (SELECT *, approach.epoch_date_close_approach AS raw_epoch FROM valid_approaches)
WHERE date_differs OR epoch_differs OR feed_day_differs
