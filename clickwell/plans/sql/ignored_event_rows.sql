-- Feed rows the RAW load ignores, why, and whether they differ from the row kept.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY export_no, line_no) AS rn FROM event_feed
), firsts AS (
  SELECT event_id, user_id, event_type, event_ts FROM ranked WHERE rn = 1
)
SELECT f.event_id, f.export_no, f.line_no,
       CASE WHEN r.event_id IS NOT NULL THEN 'stored' ELSE 'repeat' END AS reason,
       NOT (f.user_id IS NOT DISTINCT FROM coalesce_kept.user_id
            AND f.event_type IS NOT DISTINCT FROM coalesce_kept.event_type
            AND f.event_ts IS NOT DISTINCT FROM coalesce_kept.event_ts) AS differs
FROM ranked f
LEFT JOIN raw_events r ON r.event_id = f.event_id
LEFT JOIN firsts k ON k.event_id = f.event_id
CROSS JOIN LATERAL (
  SELECT CASE WHEN r.event_id IS NOT NULL THEN r.user_id ELSE k.user_id END AS user_id,
         CASE WHEN r.event_id IS NOT NULL THEN r.event_type ELSE k.event_type END AS event_type,
         CASE WHEN r.event_id IS NOT NULL THEN r.event_ts ELSE k.event_ts END AS event_ts
) coalesce_kept
WHERE r.event_id IS NOT NULL OR f.rn > 1
