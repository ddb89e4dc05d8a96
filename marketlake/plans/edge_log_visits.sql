WITH t AS (
  SELECT source_file, line_no,
         string_split(regexp_replace(line, '[ \t\r\n]+$', ''), ' ') AS tok
  FROM weblog_lines WHERE starts_with(source_file, 'edge/')
), p AS (
  SELECT source_file, line_no, tok[1] AS ip, tok[7] AS url,
         regexp_replace(tok[11], '^"|"$', '', 'g') AS referrer,
         CAST(try_strptime(regexp_replace(tok[4], '^\[', '') || ' ' || regexp_replace(tok[5], '\]$', ''),
                           '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMP) AS ts,
         TRY_CAST(tok[9] AS INTEGER) AS status
  FROM t WHERE len(tok) >= 12
), hits AS (
  SELECT DISTINCT ON (source_file, line_no) * FROM p
  WHERE ts IS NOT NULL AND status < 400
    AND url NOT IN ('/static/css/main.css', '/static/js/app.js', '/img/logo.png',
                    '/favicon.ico', '/static/js/vendor.js')
), w AS (
  SELECT *, CASE WHEN lag(ts) OVER o IS NULL OR ts - lag(ts) OVER o > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS new_session,
            row_number() OVER o AS rn
  FROM hits WINDOW o AS (PARTITION BY ip ORDER BY ts, source_file, line_no)
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY ip ORDER BY rn ROWS UNBOUNDED PRECEDING) AS session_no
  FROM w
)
SELECT ip, CAST(session_no AS INTEGER) AS session_no, min(ts) AS in_time, max(ts) AS out_time,
       arg_min(url, rn) AS entry_url, arg_max(url, rn) AS exit_url,
       arg_min(referrer, rn) AS referrer, count(*) AS pages,
       CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS stay_s
FROM s GROUP BY ip, session_no
