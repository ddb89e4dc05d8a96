WITH t AS (
  SELECT source_file, line_no,
         string_split(regexp_replace(line, '[ \t\r\n]+$', ''), ' ') AS tok
  FROM weblog_lines WHERE starts_with(source_file, 'tracker/')
), p AS (
  SELECT source_file, line_no, tok[1] AS guid, tok[2] AS ip, tok[8] AS url,
         try_strptime(tok[5] || ' ' || tok[6], '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS ts,
         TRY_CAST(tok[10] AS INTEGER) AS status, TRY_CAST(tok[11] AS BIGINT) AS bytes,
         regexp_replace(tok[12], '^"|"$', '', 'g') AS referrer,
         regexp_replace(array_to_string(tok[13:], ' '), '^"|"$', '', 'g') AS agent
  FROM t WHERE len(tok) >= 13
)
SELECT * FROM p
WHERE ts IS NOT NULL AND status < 400
  AND url NOT IN ('/static/css/main.css', '/static/js/app.js', '/img/logo.png', '/favicon.ico', '/static/js/vendor.js')
