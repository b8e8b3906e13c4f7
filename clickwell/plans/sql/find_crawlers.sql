-- The most rows of each visitor within 24 hours from one of its times, counted anew for each row.
WITH counted AS (
  SELECT visitorid, "timestamp" AS moment,
         count(*) OVER (PARTITION BY visitorid ORDER BY "timestamp" RANGE BETWEEN CURRENT ROW AND 86399999 FOLLOWING) AS n
  FROM clickstream WHERE "timestamp" IS NOT NULL
)
SELECT visitorid AS user_id, count(*) AS events, max(n) AS peak_events,
       TIMESTAMP '1970-01-01' + to_milliseconds(arg_min(moment, row(-n, moment))) AS peak_start, max(n) >= 300 AS is_crawler
FROM counted GROUP BY visitorid
