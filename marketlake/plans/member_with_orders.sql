WITH o AS (SELECT member_id, list_sort(list(DISTINCT order_sn)) AS order_sns
           FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders) GROUP BY member_id)
SELECT coalesce(m.id, o.member_id) AS member_id, m.username,
       coalesce(o.order_sns, []::VARCHAR[]) AS order_sns, CAST(len(coalesce(o.order_sns, []::VARCHAR[])) AS BIGINT) AS orders
FROM members m FULL OUTER JOIN o ON m.id = o.member_id
