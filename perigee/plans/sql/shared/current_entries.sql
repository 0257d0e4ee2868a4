SELECT * FROM good_entries WHERE is_current
