WITH a AS (
  SELECT DISTINCT ON (uuid) *, try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS request_ts
  FROM ad_log WHERE starts_with(requestdate, '2024-02-01')
    AND try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
r AS (
  SELECT region, city, longitude, latitude,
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
SELECT n.uuid, n.request_ts, n.ip, r.region, r.city, r.longitude, r.latitude, n.adspacetype, n.channelid,
       n.keywords, n.sex, n.age, n.requestmode, n.processnode, n.iseffective, n.isbilling, n.isbid, n.iswin,
       n.adorderid, n.adcreativeid, n.adplatformproviderid, n.winprice, n.adpayment, n.imei, n.mac, n.idfa,
       n.openudid, CAST(n.request_ts + INTERVAL 8 HOUR AS DATE) AS dt
FROM n LEFT JOIN r ON n.num BETWEEN r.b AND r.e
