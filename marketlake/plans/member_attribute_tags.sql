WITH a AS (
  SELECT id AS member_id, 10 AS tag_id, CAST(gender AS VARCHAR) AS v FROM members
  UNION ALL SELECT id, 12, CAST(job AS VARCHAR) FROM members
  UNION ALL SELECT id, 13, CAST(politicalface AS VARCHAR) FROM members
  UNION ALL SELECT id, 14, CAST(marriage AS VARCHAR) FROM members
  UNION ALL SELECT id, 15, CAST(nationality AS VARCHAR) FROM members),
r AS (SELECT pid, rule, arg_min(id, (seq, id)) AS value_tag_id FROM tag_defs WHERE level = 5 GROUP BY pid, rule)
SELECT a.member_id, CAST(a.tag_id AS BIGINT) AS tag_id, r.value_tag_id
FROM a LEFT JOIN r ON r.pid = a.tag_id AND r.rule = a.v
