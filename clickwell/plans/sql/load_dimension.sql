-- Dimension after the merge: staged users overwrite, other dimension users unchanged.
WITH su AS (
  SELECT user_id, nullif(trim(email, ' '), '') AS email, nullif(trim(country, ' '), '') AS country,
         created_at, updated_at, 'test' AS source, TIMESTAMP '2026-08-01 00:00:00' AS load_ts
  FROM raw_users
)
SELECT * FROM dim_users d WHERE NOT EXISTS (SELECT 1 FROM su WHERE su.user_id = d.user_id)
UNION ALL
SELECT * FROM su
