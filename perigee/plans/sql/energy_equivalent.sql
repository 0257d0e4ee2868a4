SELECT id, energy, ({two_decimals bombs})::DOUBLE AS tsar_bombs
FROM (SELECT id, energy, energy / 57 AS bombs FROM sentry_object)
