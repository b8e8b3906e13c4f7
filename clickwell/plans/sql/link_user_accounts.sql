-- Accounts that share an email, directly or through other accounts, with the smallest user_id they reach.
WITH RECURSIVE held AS (
  SELECT DISTINCT user_id, lower(replace(nullif(trim(email, ' '), ''), 'İ', 'i' || chr(775))) AS email
  FROM (SELECT user_id, email FROM user_feed UNION ALL SELECT user_id, email FROM raw_users)
), links AS (
  SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM held a JOIN held b USING (email)
), reached AS (
  SELECT DISTINCT user_id, user_id AS other FROM held
  UNION
  SELECT r.user_id, l.other FROM reached r JOIN links l ON l.one = r.other
), persons AS (SELECT user_id, min(other) AS person_id FROM reached GROUP BY user_id)
SELECT user_id, person_id, count(*) OVER (PARTITION BY person_id) AS accounts FROM persons
