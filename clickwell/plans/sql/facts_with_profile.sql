-- Facts with the latest profile version that began by their time.
WITH moments AS (
  SELECT user_id, updated_at, nullif(trim(email, ' '), '') AS email, nullif(trim(country, ' '), '') AS country
  FROM user_feed WHERE updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY export_no DESC, line_no DESC) = 1
), changes AS (
  SELECT * FROM moments
  WINDOW w AS (PARTITION BY user_id ORDER BY updated_at)
  QUALIFY row_number() OVER w = 1 OR email IS DISTINCT FROM lag(email) OVER w OR country IS DISTINCT FROM lag(country) OVER w
), versions AS (SELECT user_id, email, country, updated_at AS valid_from FROM changes)
SELECT f.event_id, f.user_id, f.event_type, f.event_ts, v.email, v.country, v.valid_from
FROM fact_events f ASOF LEFT JOIN versions v ON f.user_id = v.user_id AND f.event_ts >= v.valid_from
