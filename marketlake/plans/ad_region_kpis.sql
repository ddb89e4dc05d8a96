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
  FROM a),
placed AS (SELECT n.*, r.region, r.city FROM n LEFT JOIN r ON n.num BETWEEN r.b AND r.e),
k AS (
  SELECT region, city,
    count(*) FILTER (requestmode = 1 AND processnode >= 1) AS original_requests,
    count(*) FILTER (requestmode = 1 AND processnode >= 2) AS valid_requests,
    count(*) FILTER (requestmode = 1 AND processnode = 3) AS ad_requests,
    count(*) FILTER (adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid != 0) AS bids,
    count(*) FILTER (adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND iswin = 1) AS wins,
    count(*) FILTER (iseffective = 1 AND requestmode = 2) AS ad_impressions,
    count(*) FILTER (iseffective = 1 AND requestmode = 3) AS ad_clicks,
    count(*) FILTER (iseffective = 1 AND isbilling = 1 AND requestmode = 2) AS media_impressions,
    count(*) FILTER (iseffective = 1 AND isbilling = 1 AND requestmode = 3) AS media_clicks,
    coalesce(sum(floor(winprice / 1000)) FILTER (adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
             AND iswin = 1 AND adorderid > 20000 AND adcreativeid > 200000), 0)::BIGINT AS spend,
    coalesce(sum(floor(adpayment / 1000)) FILTER (adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
             AND iswin = 1 AND adorderid > 20000 AND adcreativeid > 200000), 0)::BIGINT AS cost
  FROM placed GROUP BY region, city)
SELECT *, wins / bids AS win_rate, media_clicks / ad_clicks AS click_rate FROM k
WHERE bids != 0 AND wins != 0 AND ad_clicks != 0 AND media_clicks != 0
