SELECT 'landed' AS source, id, NULL::DATE AS feed_date, fetched_at, risk.* FROM valid_lookups
UNION ALL BY NAME
SELECT 'stored' AS source, * FROM sentry_object
