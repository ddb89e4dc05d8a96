WITH m AS (SELECT id AS member_id, birthday, CAST(strftime(birthday, '%Y%m%d') AS BIGINT) AS ymd,
                  CAST(strftime(birthday, '%m%d') AS BIGINT) AS md FROM members),
dec AS (SELECT id, seq, CAST(split_part(rule, '-', 1) AS BIGINT) AS lo, CAST(split_part(rule, '-', 2) AS BIGINT) AS hi
        FROM tag_defs WHERE level = 5 AND pid = 11),
zod AS (SELECT id, seq, CAST(split_part(rule, '-', 1) AS BIGINT) AS lo, CAST(split_part(rule, '-', 2) AS BIGINT) AS hi
        FROM tag_defs WHERE level = 5 AND pid = 22)
SELECT member_id, birthday,
       (SELECT arg_min(id, (seq, id)) FROM dec WHERE m.ymd BETWEEN dec.lo AND dec.hi) AS decade_tag_id,
       (SELECT arg_min(id, (seq, id)) FROM zod
         WHERE CASE WHEN zod.lo <= zod.hi THEN m.md BETWEEN zod.lo AND zod.hi
                    ELSE m.md >= zod.lo OR m.md <= zod.hi END) AS zodiac_tag_id
FROM m
