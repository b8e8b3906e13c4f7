-- Dimension after loading the feeds through RAW and staging.
WITH raw_after AS (
  SELECT user_id, email, country, created_at, updated_at FROM raw_users r
  WHERE NOT EXISTS (SELECT 1 FROM user_feed f WHERE f.user_id = r.user_id)
  UNION ALL
  SELECT user_id, email, country, created_at, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY export_no DESC, line_no DESC) AS rn FROM user_feed)
  WHERE rn = 1
), su AS (
  SELECT user_id, nullif(trim(email, ' '), '') AS email, nullif(trim(country, ' '), '') AS country,
         created_at, updated_at, 'test' AS source, TIMESTAMP '2026-08-01 00:00:00' AS load_ts
  FROM raw_after
)
SELECT * FROM dim_users d WHERE NOT EXISTS (SELECT 1 FROM su WHERE su.user_id = d.user_id)
UNION ALL
SELECT * FROM su
