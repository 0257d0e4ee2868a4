WITH RECURSIVE nodes AS (
  SELECT feed_date, fetch_id, entry_position, NULL::VARCHAR AS path, entry_json AS value
  FROM current_entries
  UNION ALL
  SELECT
    feed_date, fetch_id, entry_position,
    if(json_type(nodes.value) = 'ARRAY', nodes.path, concat_ws('.', nodes.path, child.key)),
    child.value
  FROM nodes, json_each(nodes.value) AS child
  WHERE json_type(nodes.value) IN ('ARRAY', 'OBJECT')
), found AS (
  SELECT feed_date, path, count(DISTINCT (fetch_id, entry_position)) AS entries_with_path
  FROM nodes
  WHERE json_type(value) NOT IN ('ARRAY', 'OBJECT', 'NULL')
  GROUP BY feed_date, path
)
SELECT *, regexp_full_match(path,
  'id|neo_reference_id|name|nasa_jpl_url|links\.self|absolute_magnitude_h'
  || '|estimated_diameter\.(kilometers|meters|miles|feet)\.estimated_diameter_(min|max)'
  || '|is_potentially_hazardous_asteroid|is_sentry_object|sentry_data'
  || '|close_approach_data\.(close_approach_date(_full)?|epoch_date_close_approach|orbiting_body'
  || '|relative_velocity\.(kilometers_per_second|kilometers_per_hour|miles_per_hour)'
  || '|miss_distance\.(astronomical|lunar|kilometers|miles))'
) AS is_known
FROM found
JOIN (SELECT feed_date, count(*) AS day_entries FROM current_entries GROUP BY 1) USING (feed_date)
