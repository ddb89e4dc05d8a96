WITH attr AS (
  SELECT id AS member_id, 10 AS tag, CAST(gender AS VARCHAR) AS v FROM members
  UNION ALL SELECT id, 12, CAST(job AS VARCHAR) FROM members
  UNION ALL SELECT id, 13, CAST(politicalface AS VARCHAR) FROM members
  UNION ALL SELECT id, 14, CAST(marriage AS VARCHAR) FROM members
  UNION ALL SELECT id, 15, CAST(nationality AS VARCHAR) FROM members),
rules AS (SELECT pid, rule, arg_min(id, (seq, id)) AS value_id FROM tag_defs WHERE level = 5 GROUP BY pid, rule),
base AS (SELECT attr.member_id, rules.value_id AS tag_id FROM attr JOIN rules ON rules.pid = attr.tag AND rules.rule = attr.v),
m AS (SELECT id AS member_id, CAST(strftime(birthday, '%Y%m%d') AS BIGINT) AS ymd,
             CAST(strftime(birthday, '%m%d') AS BIGINT) AS md FROM members WHERE birthday IS NOT NULL),
ranges AS (SELECT pid, id, seq, CAST(split_part(rule, '-', 1) AS BIGINT) AS lo, CAST(split_part(rule, '-', 2) AS BIGINT) AS hi
           FROM tag_defs WHERE level = 5 AND pid IN (11, 16, 22)),
decade AS (SELECT m.member_id, arg_min(r.id, (r.seq, r.id)) AS tag_id FROM m JOIN ranges r
           ON r.pid = 11 AND m.ymd BETWEEN r.lo AND r.hi GROUP BY m.member_id),
zodiac AS (SELECT m.member_id, arg_min(r.id, (r.seq, r.id)) AS tag_id FROM m JOIN ranges r
           ON r.pid = 22 AND CASE WHEN r.lo <= r.hi THEN m.md BETWEEN r.lo AND r.hi ELSE m.md >= r.lo OR m.md <= r.hi END
           GROUP BY m.member_id),
fin AS (SELECT DISTINCT ON (order_id) * FROM shop_orders WHERE order_status = 2 AND finish_time > 0),
as_of_t AS (SELECT max(finish_time) AS t FROM fin),
cyc_days AS (SELECT member_id, date_diff('day', CAST(make_timestamp(max(finish_time) * 1000000) + INTERVAL 8 HOUR AS DATE),
                                         (SELECT CAST(make_timestamp(t * 1000000) + INTERVAL 8 HOUR AS DATE) FROM as_of_t)) AS days
             FROM fin GROUP BY member_id),
cycle AS (SELECT c.member_id, arg_min(r.id, (r.seq, r.id)) AS tag_id FROM cyc_days c JOIN ranges r
          ON r.pid = 16 AND c.days BETWEEN r.lo AND r.hi GROUP BY c.member_id),
codes AS (SELECT member_id, lower(trim(payment_code)) AS code, count(*) AS uses
          FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders) WHERE lower(trim(payment_code)) != ''
          GROUP BY 1, 2),
pref AS (SELECT member_id, arg_min(code, (-uses, code)) AS code FROM codes GROUP BY member_id),
pay AS (SELECT pref.member_id, rules.value_id AS tag_id FROM pref JOIN rules ON rules.pid = 17 AND rules.rule = pref.code),
rows_ AS (SELECT * FROM base UNION SELECT * FROM decade UNION SELECT * FROM zodiac
          UNION SELECT * FROM cycle UNION SELECT * FROM pay),
profile AS (SELECT member_id, list_sort(list(DISTINCT tag_id)) AS tags FROM rows_ WHERE tag_id IS NOT NULL GROUP BY member_id),
prow AS (SELECT DISTINCT member_id, tag_id FROM rows_ WHERE tag_id IS NOT NULL),
down AS (
  WITH RECURSIVE d(chosen, id) AS (
    SELECT id, id FROM tag_defs WHERE id IN (101, 16)
    UNION ALL
    SELECT d.chosen, c.id FROM tag_defs c JOIN d ON c.pid = d.id)
  SELECT * FROM d),
hits AS (SELECT DISTINCT prow.member_id, down.chosen FROM prow JOIN down ON down.id = prow.tag_id),
aud AS (SELECT DISTINCT member_id FROM hits)
SELECT aud.member_id,
       CASE WHEN m2.username IS NULL OR length(m2.username) = 0 THEN '' ELSE substr(m2.username, 1, 1) || '**' END AS name,
       CASE WHEN m2.mobile IS NULL THEN '' WHEN length(m2.mobile) < 6 THEN m2.mobile
            ELSE substr(m2.mobile, 1, 3) || repeat('*', length(m2.mobile) - 6) || substr(m2.mobile, length(m2.mobile) - 2) END AS mobile,
       CASE WHEN m2.email IS NULL THEN '' WHEN length(m2.email) < 6 THEN m2.email
            ELSE substr(m2.email, 1, 3) || repeat('*', length(m2.email) - 6) || substr(m2.email, length(m2.email) - 2) END AS email
FROM aud JOIN members m2 ON m2.id = aud.member_id
