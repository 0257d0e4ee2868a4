SELECT
  name,
  CASE WHEN NOT is_potentially_hazardous_asteroid THEN 'False' ELSE 'True' END AS is_dangerous,
  energy,
  ({two_decimals bombs})::DOUBLE AS tsar_bombs
FROM space_objects JOIN (SELECT id, energy, energy / 57 AS bombs FROM sentry_object) USING (id)
ORDER BY energy DESC NULLS LAST
