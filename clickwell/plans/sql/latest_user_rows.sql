-- The last offered row of each user_id.
SELECT user_id, email, country, created_at, updated_at, export_no, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY export_no DESC, line_no DESC) AS rn FROM user_feed)
WHERE rn = 1
