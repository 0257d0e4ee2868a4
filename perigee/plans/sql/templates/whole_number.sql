CASE WHEN regexp_full_match({source}, ' *[+-]?[0-9]+ *') THEN try_cast({source} AS BIGINT) END
