SELECT entry_id, name, regexp_replace(name, '[()]', '', 'g') AS clean_name FROM feed_entries
