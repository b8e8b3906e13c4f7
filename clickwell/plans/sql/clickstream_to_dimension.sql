-- The dimension of a whole run from the clickstream: one row per visitor, first and last time.
SELECT visitorid AS user_id, CAST(NULL AS VARCHAR) AS email, CAST(NULL AS VARCHAR) AS country,
       min(make_timestamp("timestamp" * 1000)) AS created_at,
       max(make_timestamp("timestamp" * 1000)) AS updated_at,
       'test' AS source, TIMESTAMP '2026-08-01 00:00:00' AS load_ts
FROM clickstream
WHERE visitorid IS NOT NULL
GROUP BY visitorid
