SELECT
  fetch_id, id, row_number() OVER history AS version, fetched_at, risk.*,
  lag(risk.ip) OVER history AS previous_ip,
  risk.ip / nullif(previous_ip, 0) AS ip_ratio
FROM (
  SELECT * FROM valid_lookups
  QUALIFY risk IS DISTINCT FROM lag(risk) OVER (PARTITION BY id ORDER BY fetched_at, fetch_id)
)
WINDOW history AS (PARTITION BY id ORDER BY fetched_at, fetch_id)
