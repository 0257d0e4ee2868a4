-- One approach per object and time: the one reported last.
SELECT * FROM valid_approaches
QUALIFY 1 = row_number() OVER (
  PARTITION BY id, close_approach_date ORDER BY received_at DESC, entry_id DESC, position DESC
)
