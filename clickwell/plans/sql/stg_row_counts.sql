-- Rows of the staged users and staged events built from RAW.
WITH su AS (
  SELECT user_id, nullif(trim(email, ' '), '') AS email, nullif(trim(country, ' '), '') AS country,
         created_at, updated_at, 'test' AS source, TIMESTAMP '2026-08-01 00:00:00' AS load_ts
  FROM raw_users
), se AS (
  SELECT event_id, user_id, lower(replace(trim(event_type, ' '), 'İ', 'i' || chr(775))) AS event_type, event_ts,
         'test' AS source, TIMESTAMP '2026-08-01 00:00:00' AS load_ts
  FROM raw_events
  WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND event_ts IS NOT NULL
)
SELECT 'stg.users' AS table_name, CAST(count(*) AS BIGINT) AS cnt FROM su
UNION ALL
SELECT 'stg.events', CAST(count(*) AS BIGINT) FROM se
