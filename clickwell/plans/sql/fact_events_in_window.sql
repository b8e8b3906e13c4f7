-- Facts of the week starting 2026-04-06 in time order.
SELECT * FROM fact_events
WHERE event_ts >= TIMESTAMP '2026-04-06 00:00:00' AND event_ts < TIMESTAMP '2026-04-13 00:00:00'
ORDER BY event_ts, event_id
