SELECT * FROM (
  SELECT 'nasa_url' AS type, left(nasa_jpl_url, 55) AS link FROM valid_approaches
  UNION
  SELECT 'link_self', left(links.self, 36) FROM valid_approaches
)
WHERE link IS NOT NULL
