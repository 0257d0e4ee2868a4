WITH written AS (SELECT * FROM stored_rows UNION ALL BY NAME SELECT * FROM loaded_rows)
{control_totals written}
