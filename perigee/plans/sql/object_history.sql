WITH arrivals AS (
  SELECT DISTINCT id, received_at, entry_id, struct_pack(
    name, absolute_magnitude, is_potentially_hazardous_asteroid, is_sentry_object
  ) AS attributes
  FROM valid_approaches
), compared AS (
  SELECT *, attributes IS DISTINCT FROM lag(attributes) OVER arrival AS is_change
  FROM arrivals
  WINDOW arrival AS (PARTITION BY id ORDER BY received_at, entry_id)
), versions AS (
  SELECT id, version, attributes, min(received_at) AS valid_from, count(*) AS entry_count
  FROM (
    SELECT *, sum(is_change::INT) OVER arrival::BIGINT AS version
    FROM compared
    WINDOW arrival AS (PARTITION BY id ORDER BY received_at, entry_id)
  )
  GROUP BY ALL
)
SELECT
  id, version, attributes.*, valid_from,
  lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, entry_count
FROM versions
