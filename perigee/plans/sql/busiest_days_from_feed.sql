SELECT close_approach_date::DATE AS date, count(*) AS asteroid_count
FROM current_approaches
GROUP BY 1
ORDER BY asteroid_count DESC
