WITH l AS (
  SELECT string_split(regexp_replace(line, '[ \t\r\n]+$', ''), ' ') AS tok,
         starts_with(source_file, 'tracker/') AS tracker
  FROM weblog_lines WHERE starts_with(source_file, 'tracker/') OR starts_with(source_file, 'edge/')),
ips AS (
  SELECT DISTINCT CASE WHEN tracker THEN tok[2] ELSE tok[1] END AS ip
  FROM l WHERE len(tok) >= CASE WHEN tracker THEN 13 ELSE 12 END),
n AS (
  SELECT ip, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                   AND CAST(split_part(ip, '.', 1) AS INT) <= 255 AND CAST(split_part(ip, '.', 2) AS INT) <= 255
                   AND CAST(split_part(ip, '.', 3) AS INT) <= 255 AND CAST(split_part(ip, '.', 4) AS INT) <= 255
              THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
                   + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS ip_num
  FROM ips),
r AS (
  SELECT *, CAST(split_part(begin_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(begin_ip, '.', 2) AS BIGINT) * 65536
         + CAST(split_part(begin_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(begin_ip, '.', 4) AS BIGINT) AS b,
         CAST(split_part(end_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(end_ip, '.', 2) AS BIGINT) * 65536
         + CAST(split_part(end_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(end_ip, '.', 4) AS BIGINT) AS e
  FROM ip_ranges)
SELECT n.ip, n.ip_num, coalesce(r.country, 'unknown') AS country, r.area, r.region, r.city, r.longitude, r.latitude
FROM n LEFT JOIN r ON n.ip_num BETWEEN r.b AND r.e
