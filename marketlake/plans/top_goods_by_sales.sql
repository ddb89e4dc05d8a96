WITH l AS (SELECT DISTINCT ON (og_id) * FROM order_goods),
g AS (
  SELECT goods_id, CAST(sum(goods_number) AS BIGINT) AS units,
         CAST(sum(goods_price * goods_number) AS DECIMAL(20, 2)) AS sales,
         arg_min(goods_name, og_id) AS goods_name
  FROM l GROUP BY goods_id)
SELECT CAST(row_number() OVER (ORDER BY units DESC, goods_id) AS INTEGER) AS rank,
       goods_id, goods_name, units, sales
FROM g ORDER BY units DESC, goods_id LIMIT 10
