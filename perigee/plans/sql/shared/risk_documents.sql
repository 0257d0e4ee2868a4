-- Every risk response as JSON, with the reason why it has no summary.
SELECT
  *,
  {as_json body} AS document,
  CASE
    WHEN status IS NULL THEN 'timeout'
    WHEN status <> 200 THEN 'http_error'
    WHEN coalesce(body, '') = '' THEN 'empty_body'
    WHEN document IS NULL THEN 'bad_json'
    WHEN json_type(document, '$.summary') IS DISTINCT FROM 'OBJECT' THEN 'no_summary'
  END AS fault,
  CASE WHEN fault IS NULL THEN json_extract(document, '$.summary') END AS summary,
  row_number() OVER (PARTITION BY id ORDER BY fetched_at, fetch_id) AS attempt,
  [
    'method', 'pdate', 'cdate', 'first_obs', 'last_obs', 'darc', 'mass', 'diameter', 'ip', 'n_imp',
    'v_inf', 'ndop', 'energy', 'ndel', 'ps_cum', 'ps_max', 'ts_max', 'v_imp', 'nsat'
  ] AS risk_fields
FROM risk_raw
