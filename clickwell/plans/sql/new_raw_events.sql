-- First feed row of each event_id that RAW does not hold.
SELECT event_id, user_id, event_type, event_ts, export_no, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY export_no, line_no) AS rn FROM event_feed) f
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM raw_events r WHERE r.event_id = f.event_id)
