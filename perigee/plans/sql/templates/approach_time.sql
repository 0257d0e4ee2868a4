CASE
  WHEN regexp_full_match({source}, '[0-9]{4}-[A-Za-z]{3}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
  THEN try_strptime({source}, '%Y-%b-%d %H:%M')
END
