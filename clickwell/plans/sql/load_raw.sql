-- RAW events after the load: stored rows unchanged plus the first feed row of each new id.
SELECT event_id, user_id, event_type, event_ts FROM raw_events
  UNION ALL
  SELECT f.event_id, f.user_id, f.event_type, f.event_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY export_no, line_no) AS rn FROM event_feed) f
  WHERE f.rn = 1 AND NOT EXISTS (SELECT 1 FROM raw_events r WHERE r.event_id = f.event_id)
