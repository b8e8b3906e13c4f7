-- event_ids offered more than once, plus the NULL id if present.
SELECT event_id, CAST(count(*) AS BIGINT) AS rows
FROM event_feed GROUP BY event_id
HAVING count(*) > 1 OR event_id IS NULL
