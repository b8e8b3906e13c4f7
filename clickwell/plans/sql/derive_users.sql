-- One user per visitor: first and last event time as zoneless milliseconds, empty profile.
SELECT visitorid AS user_id, CAST(NULL AS VARCHAR) AS email, CAST(NULL AS VARCHAR) AS country,
       min(make_timestamp("timestamp" * 1000)) AS created_at,
       max(make_timestamp("timestamp" * 1000)) AS updated_at
FROM clickstream
WHERE visitorid IS NOT NULL
GROUP BY visitorid
ORDER BY user_id
