-- Staged users: email and country trimmed of spaces, blanks as NULL.
SELECT user_id, nullif(trim(email, ' '), '') AS email, nullif(trim(country, ' '), '') AS country,
         created_at, updated_at, 'test' AS source, TIMESTAMP '2026-08-01 00:00:00' AS load_ts
  FROM raw_users
