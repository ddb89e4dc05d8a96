SELECT CAST(order_id AS VARCHAR) AS key, order_id, order_sn, member_id, finish_time, order_amount
FROM shop_orders WHERE order_status = 2
