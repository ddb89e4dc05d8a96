WITH c AS (
  SELECT CAST(id AS VARCHAR) AS row_key, 'info' AS family, k AS qualifier, v AS value
  FROM (SELECT id, unnest([
          {'k': 'username', 'v': username}, {'k': 'email', 'v': email}, {'k': 'mobile', 'v': mobile},
          {'k': 'qq', 'v': qq}, {'k': 'gender', 'v': CAST(gender AS VARCHAR)},
          {'k': 'birthday', 'v': CAST(birthday AS VARCHAR)}, {'k': 'job', 'v': CAST(job AS VARCHAR)},
          {'k': 'politicalface', 'v': CAST(politicalface AS VARCHAR)}, {'k': 'marriage', 'v': CAST(marriage AS VARCHAR)},
          {'k': 'nationality', 'v': CAST(nationality AS VARCHAR)},
          {'k': 'register_time', 'v': CAST(register_time AS VARCHAR)},
          {'k': 'last_login_ip', 'v': last_login_ip}], recursive := true) FROM members)
  WHERE id IS NOT NULL AND v IS NOT NULL)
SELECT row_key, family, qualifier, value,
       row_number() OVER (ORDER BY encode(row_key), encode(qualifier)) AS ord
FROM c
