-- Sizes of the stored dimension and fact table.
SELECT (SELECT CAST(count(*) AS BIGINT) FROM dim_users) AS dds_users,
       (SELECT CAST(count(*) AS BIGINT) FROM fact_events) AS dds_events
