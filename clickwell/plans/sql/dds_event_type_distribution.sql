-- Stored facts per event type, most frequent first.
SELECT event_type, CAST(count(*) AS BIGINT) AS cnt
FROM fact_events
GROUP BY event_type
ORDER BY cnt DESC, event_type
