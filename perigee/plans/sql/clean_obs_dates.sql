SELECT
  *,
  {observation_date first_obs} AS first_obs_date,
  {observation_date last_obs} AS last_obs_date
FROM (
  SELECT fetch_id, summary ->> 'first_obs' AS first_obs, summary ->> 'last_obs' AS last_obs
  FROM risk_documents
  WHERE fault IS NULL
)
