-- Users named by stored facts but missing from the stored dimension, with their fact counts.
SELECT e.user_id, CAST(count(*) AS BIGINT) AS orphan_events_dds
FROM fact_events e LEFT JOIN dim_users u ON u.user_id = e.user_id
WHERE u.user_id IS NULL
GROUP BY e.user_id
ORDER BY orphan_events_dds DESC, e.user_id
