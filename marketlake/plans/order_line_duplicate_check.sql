SELECT order_sn, goods_id, count(*) AS n, list_sort(list(DISTINCT og_id)) AS og_ids
FROM order_goods GROUP BY order_sn, goods_id HAVING count(*) > 1
