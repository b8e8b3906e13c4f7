-- Staged events of the week starting 2026-04-06 in time order.
WITH se AS (
  SELECT event_id, user_id, lower(replace(trim(event_type, ' '), 'İ', 'i' || chr(775))) AS event_type, event_ts,
         'test' AS source, TIMESTAMP '2026-08-01 00:00:00' AS load_ts
  FROM raw_events
  WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND event_ts IS NOT NULL
)
SELECT * FROM se
WHERE event_ts >= TIMESTAMP '2026-04-06 00:00:00' AND event_ts < TIMESTAMP '2026-04-13 00:00:00'
ORDER BY event_ts, event_id
