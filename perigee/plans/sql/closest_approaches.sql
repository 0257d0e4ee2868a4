SELECT name, miss_distance_kilometers, miss_distance_lunar, close_approach_date
FROM space_objects JOIN miss_distance USING (id)
ORDER BY miss_distance_kilometers NULLS FIRST
