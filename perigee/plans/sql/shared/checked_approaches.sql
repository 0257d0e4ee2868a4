{check_approaches delivered_entries}
