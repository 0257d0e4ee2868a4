-- Every feed response as JSON, with the reason why it is not good.
SELECT
  *,
  {as_json body} AS document,
  CASE
    WHEN status IS NULL THEN 'timeout'
    WHEN status <> 200 THEN 'http_error'
    WHEN coalesce(body, '') = '' THEN 'empty_body'
    WHEN document IS NULL THEN 'bad_json'
    WHEN json_type(document, '$.near_earth_objects') IS DISTINCT FROM 'OBJECT' THEN 'no_feed'
  END AS fault,
  CASE
    WHEN fault IS NULL
    THEN from_json(json_extract(document, '$.near_earth_objects."' || feed_date || '"'), '["JSON"]')
  END AS entries,
  fault IS NULL AND 1 = row_number() OVER (
    PARTITION BY feed_date, page_id, fault ORDER BY fetched_at DESC, fetch_id DESC
  ) AS is_current,
  row_number() OVER (PARTITION BY feed_date, page_id ORDER BY fetched_at, fetch_id) AS attempt
FROM feed_raw
