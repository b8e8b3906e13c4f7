-- Versions of each user's profile: runs of equal email and country by the time they took effect.
WITH moments AS (
  SELECT user_id, updated_at, nullif(trim(email, ' '), '') AS email, nullif(trim(country, ' '), '') AS country
  FROM user_feed WHERE updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY export_no DESC, line_no DESC) = 1
), changes AS (
  SELECT * FROM moments
  WINDOW w AS (PARTITION BY user_id ORDER BY updated_at)
  QUALIFY row_number() OVER w = 1 OR email IS DISTINCT FROM lag(email) OVER w OR country IS DISTINCT FROM lag(country) OVER w
)
SELECT user_id, email, country, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to
FROM changes
