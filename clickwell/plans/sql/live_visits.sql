-- Visits in the clickstream: a break of more than 30 minutes starts a new one.
WITH actions AS (
  SELECT visitorid AS user_id, "timestamp" AS moment, itemid, lower(replace(trim(event, ' '), 'İ', 'i' || chr(775))) AS kind,
         "timestamp" - lag("timestamp") OVER (PARTITION BY visitorid ORDER BY "timestamp") AS gap
  FROM clickstream WHERE "timestamp" IS NOT NULL
), numbered AS (
  SELECT *, sum(CASE WHEN gap > 1800000 THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY moment) AS visit FROM actions
)
SELECT user_id, TIMESTAMP '1970-01-01' + to_milliseconds(min(moment)) AS visit_start, TIMESTAMP '1970-01-01' + to_milliseconds(max(moment)) AS visit_end,
       count(*) AS events, count(DISTINCT itemid) AS items, count(*) FILTER (kind = 'transaction') AS transactions
FROM numbered GROUP BY user_id, visit
