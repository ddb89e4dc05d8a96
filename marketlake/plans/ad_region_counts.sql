WITH a AS (SELECT DISTINCT ON (uuid) * FROM ad_log),
r AS (
  SELECT region, city,
         CAST(split_part(begin_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(begin_ip, '.', 2) AS BIGINT) * 65536
         + CAST(split_part(begin_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(begin_ip, '.', 4) AS BIGINT) AS b,
         CAST(split_part(end_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(end_ip, '.', 2) AS BIGINT) * 65536
         + CAST(split_part(end_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(end_ip, '.', 4) AS BIGINT) AS e
  FROM ip_ranges),
n AS (
  SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                  AND CAST(split_part(ip, '.', 1) AS INT) <= 255 AND CAST(split_part(ip, '.', 2) AS INT) <= 255
                  AND CAST(split_part(ip, '.', 3) AS INT) <= 255 AND CAST(split_part(ip, '.', 4) AS INT) <= 255
             THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
                  + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS num
  FROM a)
SELECT r.region, r.city, count(*) AS requests FROM n LEFT JOIN r ON n.num BETWEEN r.b AND r.e
GROUP BY r.region, r.city
