SELECT id AS member_id,
       CASE WHEN username IS NULL OR length(username) = 0 THEN '' ELSE substr(username, 1, 1) || '**' END AS name_masked,
       CASE WHEN mobile IS NULL THEN '' WHEN length(mobile) < 6 THEN mobile
            ELSE substr(mobile, 1, 3) || repeat('*', length(mobile) - 6) || substr(mobile, length(mobile) - 2) END AS mobile_masked,
       CASE WHEN email IS NULL THEN '' WHEN length(email) < 6 THEN email
            ELSE substr(email, 1, 3) || repeat('*', length(email) - 6) || substr(email, length(email) - 2) END AS email_masked,
       CASE WHEN qq IS NULL THEN '' WHEN length(qq) < 6 THEN qq
            ELSE substr(qq, 1, 3) || repeat('*', length(qq) - 6) || substr(qq, length(qq) - 2) END AS qq_masked,
       md5(mobile) AS md5_mobile
FROM members
