SELECT
  column_name, f.row_count, f.row_count - f.filled AS null_count, f.distinct_count,
  CASE WHEN f.type IN ('BIGINT', 'INTEGER', 'DOUBLE') THEN try(f.low::DOUBLE) END AS min_value,
  CASE WHEN f.type IN ('BIGINT', 'INTEGER', 'DOUBLE') THEN try(f.high::DOUBLE) END AS max_value,
  CASE WHEN f.type = 'VARCHAR' THEN f.longest::INT END AS max_length
FROM (
  UNPIVOT (
    SELECT {
      'row_count': count(*), 'filled': count(COLUMNS(*)),
      'distinct_count': count(DISTINCT COLUMNS(*)), 'type': typeof(min(COLUMNS(*))),
      'low': min(COLUMNS(*))::VARCHAR, 'high': max(COLUMNS(*))::VARCHAR,
      'longest': max(length(COLUMNS(*)::VARCHAR))
    }
    FROM {source}
  )
  ON COLUMNS(*) INTO NAME column_name VALUE f
)
