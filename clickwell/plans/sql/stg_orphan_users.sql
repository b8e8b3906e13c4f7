-- Users named by staged events but missing from staged users, with their event counts.
WITH se AS (
  SELECT event_id, user_id FROM raw_events
  WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND event_ts IS NOT NULL
)
SELECT se.user_id, CAST(count(*) AS BIGINT) AS orphan_events
FROM se LEFT JOIN raw_users u ON u.user_id = se.user_id
WHERE u.user_id IS NULL
GROUP BY se.user_id
ORDER BY orphan_events DESC, se.user_id
