WITH l AS (
  SELECT source_file, line_no,
         string_split(regexp_replace(line, '[ \t\r\n]+$', ''), ' ') AS tok,
         CASE WHEN starts_with(source_file, 'tracker/') THEN 'tracker'
              WHEN starts_with(source_file, 'edge/') THEN 'edge' END AS kind
  FROM weblog_lines),
p AS (
  SELECT kind, source_file, line_no,
         CASE WHEN kind = 'tracker' THEN len(tok) >= 13 ELSE len(tok) >= 12 END AS parsed,
         CASE WHEN kind = 'tracker' THEN try_strptime(tok[5] || ' ' || tok[6], '%Y-%m-%d %H:%M:%S')
              ELSE try_strptime(regexp_replace(tok[4], '^\[', '') || ' ' || regexp_replace(tok[5], '\]$', ''),
                                '%d/%b/%Y:%H:%M:%S %z') END AS ts,
         TRY_CAST(CASE WHEN kind = 'tracker' THEN tok[10] ELSE tok[9] END AS INTEGER) AS status,
         tok[1] AS visitor
  FROM l WHERE kind IS NOT NULL),
f AS (
  SELECT *, parsed AND ts IS NOT NULL AND status IS NOT NULL AND status < 400 AS valid,
         CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})(\.log)?$', 1) AS DATE) AS file_day
  FROM p)
SELECT kind, file_day, count(*) AS lines_read,
       count(*) FILTER (parsed) AS parsed, count(*) FILTER (valid) AS valid,
       count(*) - count(DISTINCT (source_file, line_no)) AS repeated,
       count(DISTINCT visitor) FILTER (valid) AS visitors
FROM f GROUP BY kind, file_day
