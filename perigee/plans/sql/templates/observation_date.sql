CASE
  WHEN regexp_full_match(split_part({source}, '.', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
  THEN try_strptime(split_part({source}, '.', 1), '%Y-%m-%d')::DATE
END
