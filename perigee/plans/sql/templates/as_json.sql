CASE
  WHEN json_valid({source}) THEN {source}
  WHEN json_valid(replace({source}, '''', '"')) THEN replace({source}, '''', '"')
END
