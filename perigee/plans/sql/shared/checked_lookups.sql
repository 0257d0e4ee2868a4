-- Every risk response with its typed fields in `risk`, and the reason why it is not valid.
WITH readings AS (
  SELECT
    *,
    list_transform(risk_fields, lambda key: json_extract_string(summary, key)) AS texts,
    list_transform(texts, lambda raw: {number raw}) AS numbers,
    list_transform(texts, lambda raw: try_cast({whole_number raw} AS INT)) AS wholes,
    list_transform(texts, lambda raw: {observation_date raw}) AS dates,
    list_transform(texts, lambda raw: CASE
      WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime(raw, '%Y-%m-%d %H:%M:%S')
    END) AS times
  FROM risk_documents
), typed AS (
  SELECT *, {
    'method': CASE WHEN length(texts[1]) <= 10 THEN texts[1] END,
    'pdate': times[2], 'cdate': times[3], 'first_obs': dates[4], 'last_obs': dates[5],
    'darc': numbers[6], 'mass': numbers[7], 'diameter': numbers[8], 'ip': numbers[9],
    'n_imp': wholes[10], 'v_inf': numbers[11], 'ndop': wholes[12], 'energy': numbers[13],
    'ndel': wholes[14], 'ps_cum': numbers[15], 'ps_max': numbers[16], 'ts_max': numbers[17],
    'v_imp': numbers[18], 'nsat': wholes[19]
  } AS risk
  FROM readings
)
SELECT
  fetch_id, id, fetched_at, attempt, document, risk,
  list_filter(risk_fields, lambda key, place:
    texts[place] IS NOT NULL AND json_extract_string(to_json(risk), key) IS NULL
  )[1] AS field,
  coalesce(fault, CASE WHEN field IS NOT NULL THEN 'bad_value' END) AS reason
FROM typed
