WITH b AS (
  SELECT DISTINCT o.member_id, l.goods_id
  FROM (SELECT DISTINCT ON (og_id) * FROM order_goods) l
  JOIN (SELECT DISTINCT ON (order_id) * FROM shop_orders) o ON l.order_sn = o.order_sn)
SELECT x.goods_id AS goods_a, y.goods_id AS goods_b, list_sort(list(x.member_id)) AS members,
       CAST(count(*) AS BIGINT) AS buyers
FROM b x JOIN b y ON x.member_id = y.member_id AND x.goods_id < y.goods_id
GROUP BY 1, 2
