WITH n AS (SELECT unnest(['Province', 'Mobile', 'Reserved']) AS name)
SELECT n.name, r.begin_ip, r.end_ip,
       CAST(split_part(begin_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(begin_ip, '.', 2) AS BIGINT) * 65536
       + CAST(split_part(begin_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(begin_ip, '.', 4) AS BIGINT) AS begin_num,
       CAST(split_part(end_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(end_ip, '.', 2) AS BIGINT) * 65536
       + CAST(split_part(end_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(end_ip, '.', 4) AS BIGINT) AS end_num,
       r.country, r.area
FROM ip_ranges r JOIN n ON contains(r.country, n.name) OR contains(r.area, n.name)
