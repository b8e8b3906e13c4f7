-- Rows offered per export and in total (export_no NULL), for users and events.
SELECT 'users' AS table_name, export_no, CAST(count(*) AS BIGINT) AS offered FROM user_feed GROUP BY ROLLUP (export_no)
UNION ALL
SELECT 'events', export_no, CAST(count(*) AS BIGINT) FROM event_feed GROUP BY ROLLUP (export_no)
