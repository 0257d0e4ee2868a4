SELECT
  name, estimated_size_km AS estimated_diameter_km, estimated_diameter_max_km,
  sum(pairs::HUGEINT * view_rows)::DECIMAL(38, 0) AS copies
FROM (
  SELECT id, name, estimated_diameter_max_km, count(*) AS pairs
  FROM space_objects JOIN estimated_size USING (id)
  GROUP BY ALL
)
JOIN (
  SELECT id, estimated_size_km, count(*) AS view_rows
  FROM space_objects JOIN labelled_sizes USING (id)
  GROUP BY ALL
) USING (id)
GROUP BY ALL
ORDER BY estimated_diameter_max_km DESC NULLS LAST
