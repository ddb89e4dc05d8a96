SELECT DISTINCT ON (order_id) order_id, order_sn, member_id, order_status, payment_code, add_time, pay_time,
       finish_time, order_amount, coupon_code_value, paid_amount, area_id, DATE '2024-02-29' AS dt
FROM shop_orders
WHERE CAST(make_timestamp(add_time * 1000000) + INTERVAL 8 HOUR AS DATE) <= DATE '2024-02-29'
