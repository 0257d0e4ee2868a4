SELECT id, name, COLUMNS('^estimated_size_') FROM space_objects JOIN labelled_sizes USING (id)
