-- Every staging and mart report over empty tables with the stored schemas.
WITH u AS (SELECT * FROM dim_users WHERE false), e AS (SELECT * FROM fact_events WHERE false)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM u) AS stg_users,
       (SELECT CAST(count(*) AS BIGINT) FROM e) AS stg_events,
       (SELECT CAST(sum(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM e) AS null_user_id,
       (SELECT CAST(sum(CASE WHEN event_type IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM e) AS null_event_type,
       (SELECT CAST(sum(CASE WHEN event_ts IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM e) AS null_event_ts,
       (SELECT CAST(count(*) AS BIGINT) FROM e LEFT JOIN u ON u.user_id = e.user_id WHERE u.user_id IS NULL) AS orphan_events,
       (SELECT CAST(count(*) AS BIGINT) FROM u) AS dds_users,
       (SELECT CAST(count(*) AS BIGINT) FROM e) AS dds_events,
       (SELECT CAST(count(*) AS BIGINT) FROM e LEFT JOIN u ON u.user_id = e.user_id WHERE u.user_id IS NULL) AS orphan_events_dds,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT event_type FROM e GROUP BY event_type)) * 2 AS type_rows
