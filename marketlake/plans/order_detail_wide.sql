WITH l AS (SELECT DISTINCT ON (og_id) * FROM order_goods),
o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders)
SELECT l.og_id, l.order_sn, o.order_id, o.member_id, o.order_status, o.add_time, o.area_id,
       l.goods_id, l.goods_name, l.cat1, l.cat2, l.cat3, l.shop_id, l.goods_number, l.goods_price,
       CAST(l.goods_price * l.goods_number AS DECIMAL(20, 2)) AS line_amount
FROM l LEFT JOIN o ON l.order_sn = o.order_sn
