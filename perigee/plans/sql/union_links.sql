SELECT * FROM (
  SELECT
    feed_date,
    unnest(['nasa_url', 'link_self']) AS type,
    unnest([left(nasa_jpl_url, 55), left(links.self, 36)]) AS link
  FROM ({check_approaches feed_entries})
  WHERE reason IS NULL
)
WHERE link IS NOT NULL
