-- The valid approaches of all good responses.
SELECT * FROM ({check_approaches good_entries}) WHERE reason IS NULL
