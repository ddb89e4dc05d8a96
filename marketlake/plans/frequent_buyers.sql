SELECT member_id, count(*) AS orders, CAST(sum(order_amount) AS DECIMAL(20, 2)) AS spend
FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders)
GROUP BY member_id HAVING count(*) > 20
