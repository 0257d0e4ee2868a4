SELECT
  id,
  is_potentially_hazardous_asteroid,
  CASE WHEN NOT is_potentially_hazardous_asteroid THEN 'False' ELSE 'True' END AS is_dangerous
FROM space_objects
