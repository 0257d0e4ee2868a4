SELECT entry_id, id, received_at FROM numbered_entries WHERE is_sentry_object
