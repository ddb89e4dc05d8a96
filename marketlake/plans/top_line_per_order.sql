WITH l AS (SELECT DISTINCT ON (og_id) *, CAST(goods_price * goods_number AS DECIMAL(20, 2)) AS line_amount FROM order_goods)
SELECT order_sn, og_id, goods_id, goods_name, line_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY order_sn ORDER BY line_amount DESC, og_id) AS rn FROM l)
WHERE rn = 1
