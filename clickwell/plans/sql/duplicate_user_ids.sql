-- user_ids offered more than once, plus the NULL id if present.
SELECT user_id, CAST(count(*) AS BIGINT) AS rows
FROM user_feed GROUP BY user_id
HAVING count(*) > 1 OR user_id IS NULL
