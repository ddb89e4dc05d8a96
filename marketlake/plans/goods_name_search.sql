WITH g AS (SELECT DISTINCT goods_id, goods_name FROM order_goods)
SELECT goods_id, goods_name, contains(lower(goods_name), 'pro') AS contains,
       CAST((length(lower(goods_name)) - length(replace(lower(goods_name), 'pro', ''))) / 3 AS INTEGER) AS hits,
       regexp_matches(goods_name, ' (dress|skirt) ') AS regex
FROM g WHERE contains(lower(goods_name), 'pro') OR regexp_matches(goods_name, ' (dress|skirt) ')
