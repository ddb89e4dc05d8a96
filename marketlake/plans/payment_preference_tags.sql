WITH o AS (SELECT DISTINCT ON (order_id) member_id, lower(trim(payment_code)) AS code FROM shop_orders),
c AS (SELECT member_id, code, count(*) AS uses FROM o WHERE code != '' GROUP BY member_id, code),
best AS (
  SELECT member_id, code, uses FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY uses DESC, code) AS rn FROM c) WHERE rn = 1),
rules AS (
  SELECT rule, arg_min(id, (seq, id)) AS tag_id FROM tag_defs WHERE level = 5 AND pid = 17 GROUP BY rule)
SELECT member_id, code AS payment_code, uses, rules.tag_id FROM best LEFT JOIN rules ON best.code = rules.rule
