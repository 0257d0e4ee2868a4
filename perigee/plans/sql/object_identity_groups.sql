WITH RECURSIVE mentions AS (
  SELECT DISTINCT id AS a, coalesce({whole_number neo_reference_id}, id) AS b FROM numbered_entries
), edges AS (
  SELECT a, b FROM mentions UNION SELECT b, a FROM mentions
), reach (id, other) AS (
  SELECT a, a FROM edges
  UNION
  SELECT id, b FROM reach JOIN edges ON a = other
), members AS (
  SELECT id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id
)
SELECT * FROM members
JOIN (
  SELECT group_id, count(DISTINCT entry_id) AS group_entries
  FROM members JOIN numbered_entries USING (id)
  GROUP BY group_id
) USING (group_id)
