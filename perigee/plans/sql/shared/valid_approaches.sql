SELECT * FROM checked_approaches WHERE reason IS NULL
