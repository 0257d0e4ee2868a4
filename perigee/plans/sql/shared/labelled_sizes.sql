-- Every stored size with its four labels.
WITH rounded AS (
  SELECT *, list_transform([
    estimated_diameter_meters_min, estimated_diameter_meters_max,
    estimated_diameter_min_km, estimated_diameter_max_km,
    estimated_diameter_miles_min, estimated_diameter_miles_max,
    estimated_diameter_feet_min, estimated_diameter_feet_max
  ], lambda size: {two_decimals size}) AS sizes
  FROM estimated_size
), printed AS (
  SELECT *, list_transform(sizes, lambda size: CASE
    WHEN abs(size) < 1e4 THEN regexp_replace(size::VARCHAR, '\.?0{1,2}$', '')
    WHEN abs(size) < 1e5 THEN regexp_replace(round(size, 1)::VARCHAR, '\.0$', '')
    WHEN abs(size) < 1e6 THEN round(size, 0)::VARCHAR
    ELSE round(trunc(size)::HUGEINT, 6 - length(trunc(abs(size))::VARCHAR)::INT)::VARCHAR
  END) AS ends
  FROM rounded
)
SELECT
  id,
  ends[1] || ' m - ' || ends[2] || ' m' AS estimated_size_meters,
  ends[3] || ' km - ' || ends[4] || ' km' AS estimated_size_km,
  ends[5] || ' mi - ' || ends[6] || ' mi' AS estimated_size_miles,
  ends[7] || ' ft - ' || ends[8] || ' ft' AS estimated_size_feet
FROM printed
