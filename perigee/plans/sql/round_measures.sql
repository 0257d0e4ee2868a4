SELECT
  id,
  round(COLUMNS('^estimated_diameter_')::VARCHAR::DECIMAL(38, 22), 2)::VARCHAR::DOUBLE,
  feed_date
FROM estimated_size
