WITH t AS (
  SELECT source_file, line_no,
         string_split(regexp_replace(line, '[ \t\r\n]+$', ''), ' ') AS tok
  FROM weblog_lines WHERE starts_with(source_file, 'edge/')
), p AS (
  SELECT source_file, line_no, tok,
         CAST(try_strptime(regexp_replace(tok[4], '^\[', '') || ' ' || regexp_replace(tok[5], '\]$', ''),
                           '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMP) AS ts,
         TRY_CAST(tok[9] AS INTEGER) AS status
  FROM t WHERE len(tok) >= 12
)
SELECT source_file, line_no, tok[1] AS ip, tok[2] AS remote_user, ts,
       regexp_replace(tok[6], '^"', '') AS method, tok[7] AS url, status,
       TRY_CAST(tok[10] AS BIGINT) AS bytes,
       regexp_replace(tok[11], '^"|"$', '', 'g') AS referrer,
       regexp_replace(array_to_string(tok[12:], ' '), '^"|"$', '', 'g') AS agent,
       (ts IS NOT NULL AND status IS NOT NULL AND status < 400) AS valid
FROM p
