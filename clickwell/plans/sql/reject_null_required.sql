-- NULLs per required staged-event column in the event feed offered as a staged write.
SELECT 'event_id' AS column_name, CAST(count(*) FILTER (WHERE event_id IS NULL) AS BIGINT) AS null_rows FROM event_feed
UNION ALL SELECT 'user_id', CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) FROM event_feed
UNION ALL SELECT 'event_type', CAST(count(*) FILTER (WHERE event_type IS NULL) AS BIGINT) FROM event_feed
UNION ALL SELECT 'event_ts', CAST(count(*) FILTER (WHERE event_ts IS NULL) AS BIGINT) FROM event_feed
UNION ALL SELECT 'source', CAST(0 AS BIGINT) FROM (SELECT 1)
UNION ALL SELECT 'load_ts', CAST(0 AS BIGINT) FROM (SELECT 1)
