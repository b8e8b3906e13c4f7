-- RAW events with id, user, type and time all present, unchanged.
SELECT * FROM raw_events
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND event_ts IS NOT NULL
