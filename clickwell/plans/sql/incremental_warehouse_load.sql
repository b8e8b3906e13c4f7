-- Facts after loading the feeds through RAW, staging and the marts.
WITH raw_after AS (
  SELECT event_id, user_id, event_type, event_ts FROM raw_events
  UNION ALL
  SELECT f.event_id, f.user_id, f.event_type, f.event_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY export_no, line_no) AS rn FROM event_feed) f
  WHERE f.rn = 1 AND NOT EXISTS (SELECT 1 FROM raw_events r WHERE r.event_id = f.event_id)
), se AS (
  SELECT event_id, user_id, lower(replace(trim(event_type, ' '), 'İ', 'i' || chr(775))) AS event_type, event_ts,
         'test' AS source, TIMESTAMP '2026-08-01 00:00:00' AS load_ts
  FROM raw_after
  WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND event_ts IS NOT NULL
)
SELECT * FROM fact_events
UNION ALL
SELECT * FROM se WHERE NOT EXISTS (SELECT 1 FROM fact_events f WHERE f.event_id = se.event_id)
