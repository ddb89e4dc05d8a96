WITH l AS (SELECT DISTINCT ON (og_id) * FROM order_goods),
d AS (
  SELECT CAST(make_timestamp(add_time_ms * 1000) + INTERVAL 8 HOUR AS DATE) AS day, cat1,
         sum(CAST(goods_price * goods_number AS DECIMAL(20, 2))) AS sales
  FROM l GROUP BY 1, 2),
r AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY sales DESC, cat1) AS INTEGER) AS rank, cat1,
         CAST(round(sales, 2) AS DECIMAL(20, 2)) AS sales,
         CAST(round(sum(sales) OVER (PARTITION BY day), 2) AS DECIMAL(20, 2)) AS day_total
  FROM d)
SELECT * FROM r WHERE rank <= 3
