WITH a AS (SELECT DISTINCT ON (uuid) * FROM ad_log),
k AS (
  SELECT networkmannername, ispname,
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
  FROM a GROUP BY networkmannername, ispname)
SELECT *, wins / bids AS win_rate, media_clicks / ad_clicks AS click_rate FROM k
WHERE bids != 0 AND wins != 0 AND ad_clicks != 0 AND media_clicks != 0
