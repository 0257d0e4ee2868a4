SELECT name, relative_velocity_km_per_sec, relative_velocity_km_per_hour
FROM space_objects JOIN relative_velocity USING (id)
ORDER BY relative_velocity_km_per_hour DESC NULLS LAST
