-- The first offered row of each event_id.
SELECT event_id, user_id, event_type, event_ts, export_no, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY export_no, line_no) AS rn FROM event_feed)
WHERE rn = 1
