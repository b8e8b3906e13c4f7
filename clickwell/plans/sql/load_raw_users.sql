-- RAW users after the upsert: the last feed row of each fed user, other stored users unchanged.
SELECT user_id, email, country, created_at, updated_at FROM raw_users r
  WHERE NOT EXISTS (SELECT 1 FROM user_feed f WHERE f.user_id = r.user_id)
  UNION ALL
  SELECT user_id, email, country, created_at, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY export_no DESC, line_no DESC) AS rn FROM user_feed)
  WHERE rn = 1
