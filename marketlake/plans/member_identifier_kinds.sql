WITH v AS (
  SELECT id AS member_id, 'mobile' AS field, mobile AS value FROM members WHERE mobile IS NOT NULL
  UNION ALL SELECT id, 'email', email FROM members WHERE email IS NOT NULL
  UNION ALL SELECT id, 'qq', qq FROM members WHERE qq IS NOT NULL
  UNION ALL SELECT id, 'username', username FROM members WHERE username IS NOT NULL),
f AS (
  SELECT *,
    regexp_full_match(value, '1[3-9][0-9]{9}') AS is_mobile,
    regexp_full_match(value, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}') AS is_email,
    regexp_full_match(value, '[1-9][0-9]{4,10}') AS is_qq,
    regexp_full_match(value, '[0-9]{17}[0-9Xx]') AS is_id_card,
    regexp_full_match(value, '[A-Za-z][A-Za-z0-9_]{3,19}') AS is_username,
    regexp_full_match(value, 'https?://[^ /]+(/[^ ]*)?') AS is_url,
    regexp_full_match(value, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') AS is_ip
  FROM v)
SELECT *, CASE WHEN is_mobile THEN 'mobile' WHEN is_email THEN 'email' WHEN is_qq THEN 'qq'
               WHEN is_id_card THEN 'id_card' END AS kind
FROM f
