SELECT entry_id, id, {whole_number id} AS number FROM feed_entries
