WITH t AS (
  SELECT source_file, line_no,
         string_split(regexp_replace(line, '[ \t\r\n]+$', ''), ' ') AS tok
  FROM weblog_lines WHERE starts_with(source_file, 'tracker/')
), p AS (
  SELECT source_file, line_no, tok[1] AS guid, tok[2] AS ip, tok[8] AS url,
         regexp_replace(tok[12], '^"|"$', '', 'g') AS referrer,
         regexp_replace(array_to_string(tok[13:], ' '), '^"|"$', '', 'g') AS agent,
         try_strptime(tok[5] || ' ' || tok[6], '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS ts,
         TRY_CAST(tok[10] AS INTEGER) AS status, TRY_CAST(tok[11] AS BIGINT) AS bytes
  FROM t WHERE len(tok) >= 13
), hits AS (
  SELECT DISTINCT ON (source_file, line_no) * FROM p
  WHERE ts IS NOT NULL AND status < 400
    AND url NOT IN ('/static/css/main.css', '/static/js/app.js', '/img/logo.png',
                    '/favicon.ico', '/static/js/vendor.js')
), w AS (
  SELECT *, CASE WHEN lag(ts) OVER o IS NULL OR ts - lag(ts) OVER o > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS new_session,
            lead(ts) OVER o AS next_ts, row_number() OVER o AS rn
  FROM hits WINDOW o AS (PARTITION BY guid ORDER BY ts, source_file, line_no)
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY guid ORDER BY rn ROWS UNBOUNDED PRECEDING) AS session_no
  FROM w
)
SELECT guid, CAST(session_no AS INTEGER) AS session_no,
       CAST(row_number() OVER (PARTITION BY guid, session_no ORDER BY rn) AS INTEGER) AS step,
       ts, ip, url, referrer, agent, status, bytes,
       CASE WHEN next_ts IS NOT NULL AND next_ts - ts <= INTERVAL 30 MINUTE
            THEN epoch_ms(next_ts) - epoch_ms(ts) ELSE 60000 END AS stay_ms
FROM s
