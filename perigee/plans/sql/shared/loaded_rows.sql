-- What loading all landed responses puts into the five tables.
WITH assessed AS (SELECT * FROM current_approaches LEFT JOIN latest_assessments USING (id))
{table_rows assessed}
