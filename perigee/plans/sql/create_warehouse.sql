WITH relations (relation_name, kind, column_names) AS (VALUES
  ('space_objects', 'table', 'id,name,absolute_magnitude,is_potentially_hazardous_asteroid,'
    || 'is_sentry_object,close_approach_date,orbiting_body'),
  ('estimated_size', 'table', 'id,estimated_diameter_min_km,estimated_diameter_max_km,'
    || 'estimated_diameter_meters_min,estimated_diameter_meters_max,estimated_diameter_miles_min,'
    || 'estimated_diameter_miles_max,estimated_diameter_feet_min,estimated_diameter_feet_max'),
  ('relative_velocity', 'table', 'id,relative_velocity_km_per_sec,relative_velocity_km_per_hour,'
    || 'relative_velocity_miles_per_hour'),
  ('miss_distance', 'table', 'id,miss_distance_astronomical,miss_distance_lunar,'
    || 'miss_distance_kilometers,miss_distance_miles'),
  ('sentry_object', 'table', 'id,method,pdate,cdate,first_obs,last_obs,darc,mass,diameter,ip,'
    || 'n_imp,v_inf,ndop,energy,ndel,ps_cum,ps_max,ts_max,v_imp,nsat'),
  ('space_objects_links', 'view', 'id,name,nasa_url,self_api_link'),
  ('estimated_size_range', 'view', 'id,name,estimated_size_meters,estimated_size_km,'
    || 'estimated_size_miles,estimated_size_feet')
), contents AS (
  SELECT table_name, id FROM stored_rows
  UNION ALL SELECT 'space_objects_links', id FROM space_objects
  UNION ALL SELECT 'estimated_size_range', id FROM space_objects JOIN estimated_size USING (id)
)
SELECT relations.*, count(table_name) AS row_count, count(DISTINCT id) AS object_count
FROM relations LEFT JOIN contents ON table_name = relation_name
GROUP BY ALL
