SELECT DISTINCT og_id, order_sn, goods_id, add_time_ms FROM order_goods g
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_sn = g.order_sn)
