WITH a AS (SELECT DISTINCT ON (uuid) uuid, keywords FROM ad_log)
SELECT uuid, CAST(generate_subscripts(string_split(coalesce(keywords, ''), ','), 1) - 1 AS INTEGER) AS pos,
       unnest(string_split(coalesce(keywords, ''), ',')) AS keyword,
       string_split(coalesce(keywords, ''), ',')[1] AS first_keyword
FROM a
