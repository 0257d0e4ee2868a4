SELECT DISTINCT id, close_approach_date, risk.ip, risk.energy
FROM valid_approaches LEFT JOIN latest_assessments USING (id)
WHERE miss_distance_lunar <= 10 AND (is_potentially_hazardous_asteroid OR is_sentry_object)
