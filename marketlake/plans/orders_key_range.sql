SELECT DISTINCT ON (order_id) order_id, order_sn, member_id, order_status, order_amount
FROM shop_orders WHERE order_sn >= '20240301' AND order_sn < '20240308'
