SELECT
  id,
  name,
  'https://orbits.example.invalid/tools/lookup.html#/?obj=' || id AS nasa_url,
  'http://api.example.invalid/v1/rocks/' || id || '?api_key=DEMO_KEY' AS self_api_link
FROM space_objects
