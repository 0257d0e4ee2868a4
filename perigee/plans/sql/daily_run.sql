WITH written AS (SELECT * FROM fetched_rows WHERE feed_date = DATE '2025-01-17')
{control_totals written}
