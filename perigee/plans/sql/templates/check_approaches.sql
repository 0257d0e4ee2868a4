-- Every approach of a table of entries, typed, with the first reason why it is not valid.
WITH paired AS (
  SELECT
    * RENAME (id AS raw_id, name AS raw_name),
    unnest(close_approach_data) AS approach,
    (generate_subscripts(close_approach_data, 1) - 1)::INT AS position
  FROM {source}
), texts AS (
  SELECT *, approach.close_approach_date_full AS raw_time, [
    absolute_magnitude_h,
    estimated_diameter.kilometers.estimated_diameter_min,
    estimated_diameter.kilometers.estimated_diameter_max,
    estimated_diameter.meters.estimated_diameter_min,
    estimated_diameter.meters.estimated_diameter_max,
    estimated_diameter.miles.estimated_diameter_min,
    estimated_diameter.miles.estimated_diameter_max,
    estimated_diameter.feet.estimated_diameter_min,
    estimated_diameter.feet.estimated_diameter_max,
    approach.relative_velocity.kilometers_per_second,
    approach.relative_velocity.kilometers_per_hour,
    approach.relative_velocity.miles_per_hour,
    approach.miss_distance.astronomical,
    approach.miss_distance.lunar,
    approach.miss_distance.kilometers,
    approach.miss_distance.miles
  ] AS raw_measures
  FROM paired
), typed AS (
  SELECT
    *,
    {whole_number raw_id} AS id,
    regexp_replace(raw_name, '[()]', '', 'g') AS name,
    {approach_time raw_time} AS close_approach_date,
    approach.orbiting_body AS orbiting_body,
    list_transform(raw_measures, lambda raw: {number raw}) AS measures
  FROM texts
)
SELECT
  *,
  measures[1] AS absolute_magnitude,
  measures[2] AS estimated_diameter_min_km,
  measures[3] AS estimated_diameter_max_km,
  measures[4] AS estimated_diameter_meters_min,
  measures[5] AS estimated_diameter_meters_max,
  measures[6] AS estimated_diameter_miles_min,
  measures[7] AS estimated_diameter_miles_max,
  measures[8] AS estimated_diameter_feet_min,
  measures[9] AS estimated_diameter_feet_max,
  measures[10] AS relative_velocity_km_per_sec,
  measures[11] AS relative_velocity_km_per_hour,
  measures[12] AS relative_velocity_miles_per_hour,
  measures[13] AS miss_distance_astronomical,
  measures[14] AS miss_distance_lunar,
  measures[15] AS miss_distance_kilometers,
  measures[16] AS miss_distance_miles,
  CASE
    WHEN id IS NULL THEN 'bad_id'
    WHEN name IS NULL OR length(name) > 50 THEN 'bad_name'
    WHEN close_approach_date IS NULL THEN 'bad_time'
    WHEN length(orbiting_body) > 30 THEN 'bad_body'
    WHEN list_count(measures) < list_count(raw_measures) THEN 'bad_number'
  END AS reason
FROM typed
