-- Facts after the mart merge: stored facts plus staged events with unseen ids.
WITH se AS (
  SELECT event_id, user_id, lower(replace(trim(event_type, ' '), 'İ', 'i' || chr(775))) AS event_type, event_ts,
         'test' AS source, TIMESTAMP '2026-08-01 00:00:00' AS load_ts
  FROM raw_events
  WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND event_ts IS NOT NULL
)
SELECT * FROM fact_events
UNION ALL
SELECT * FROM se WHERE NOT EXISTS (SELECT 1 FROM fact_events f WHERE f.event_id = se.event_id)
