{control_totals fetched_rows}
