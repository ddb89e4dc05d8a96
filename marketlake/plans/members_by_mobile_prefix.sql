SELECT id AS member_id, mobile,
       CASE WHEN substr(mobile, 1, 3) IN ('135', '136', '137') THEN substr(mobile, 1, 3) ELSE 'other' END AS route
FROM members
