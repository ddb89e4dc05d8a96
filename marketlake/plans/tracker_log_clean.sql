WITH t AS (
  SELECT source_file, line_no,
         string_split(regexp_replace(line, '[ \t\r\n]+$', ''), ' ') AS tok
  FROM weblog_lines WHERE starts_with(source_file, 'tracker/')
), p AS (
  SELECT source_file, line_no, tok,
         try_strptime(tok[5] || ' ' || tok[6], '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS ts,
         TRY_CAST(tok[10] AS INTEGER) AS status
  FROM t WHERE len(tok) >= 13
)
SELECT source_file, line_no, tok[1] AS guid, tok[2] AS ip, tok[3] AS remote_user, ts,
       regexp_replace(tok[7], '^"', '') AS method, tok[8] AS url, status,
       TRY_CAST(tok[11] AS BIGINT) AS bytes,
       regexp_replace(tok[12], '^"|"$', '', 'g') AS referrer,
       regexp_replace(array_to_string(tok[13:], ' '), '^"|"$', '', 'g') AS agent,
       (ts IS NOT NULL AND status IS NOT NULL AND status < 400) AS valid
FROM p
