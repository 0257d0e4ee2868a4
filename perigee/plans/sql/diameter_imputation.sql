WITH line AS (
  SELECT
    regr_slope(log10(estimated_diameter_max_km), absolute_magnitude) AS slope,
    regr_intercept(log10(estimated_diameter_max_km), absolute_magnitude) AS intercept
  FROM valid_approaches
  WHERE estimated_diameter_max_km > 0
  HAVING count(DISTINCT absolute_magnitude) > 1
)
SELECT
  entry_id, position, id, absolute_magnitude,
  pow(10, intercept + slope * absolute_magnitude) AS predicted_max_km, slope, intercept
FROM valid_approaches LEFT JOIN line ON true
WHERE absolute_magnitude IS NOT NULL AND estimated_diameter_max_km IS NULL
