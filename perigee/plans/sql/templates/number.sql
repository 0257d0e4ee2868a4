CASE
  WHEN regexp_full_match({source}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND isfinite(try_cast({source} AS DOUBLE))
  THEN try_cast({source} AS DOUBLE)
END
