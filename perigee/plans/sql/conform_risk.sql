SELECT id, risk.* FROM valid_lookups
