WITH l AS (
  SELECT source_file, line_no,
         string_split(regexp_replace(line, '[ \t\r\n]+$', ''), ' ') AS tok,
         starts_with(source_file, 'tracker/') AS tracker
  FROM weblog_lines WHERE starts_with(source_file, 'tracker/') OR starts_with(source_file, 'edge/')),
p AS (
  SELECT CASE WHEN tracker THEN 'tracker' ELSE 'edge' END AS kind,
         tok[1] AS visitor, CASE WHEN tracker THEN tok[2] ELSE tok[1] END AS ip,
         CASE WHEN tracker THEN try_strptime(tok[5] || ' ' || tok[6], '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR
              ELSE CAST(try_strptime(regexp_replace(tok[4], '^\[', '') || ' ' || regexp_replace(tok[5], '\]$', ''),
                                     '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMP) END AS ts,
         CASE WHEN tracker THEN tok[8] ELSE tok[7] END AS url,
         TRY_CAST(CASE WHEN tracker THEN tok[10] ELSE tok[9] END AS INTEGER) AS status,
         TRY_CAST(CASE WHEN tracker THEN tok[11] ELSE tok[10] END AS BIGINT) AS bytes,
         source_file, line_no
  FROM l WHERE len(tok) >= CASE WHEN tracker THEN 13 ELSE 12 END)
SELECT * FROM p WHERE ts IS NOT NULL AND status < 400
